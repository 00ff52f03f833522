WITH s AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-28 23:00:00', TIMESTAMP '2026-04-02 00:00:00', INTERVAL 30 MINUTE)) AS started_at),
c AS (SELECT started_at, i, started_at + i * INTERVAL 2 MINUTE AS until FROM s, range(1, 16) AS r(i)),
q AS (SELECT started_at, i, job, instance, status, duration_s FROM requests JOIN c ON ts <= until AND ts > until - INTERVAL 5 MINUTE
      WHERE handler <> '/metrics' AND job IN ('inference-api', 'inference-canary')),
m AS (SELECT started_at, i, job, CASE WHEN grouping(instance) = 1 THEN 'job' ELSE 'instance' END AS scope, coalesce(instance, job) AS name,
        count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS err, quantile_disc(duration_s, 0.99) AS p99
      FROM q GROUP BY GROUPING SETS ((started_at, i, job), (started_at, i, job, instance))),
j AS (SELECT k.started_at, k.scope, k.name, k.i, CASE WHEN k.p99 IS NULL THEN NULL WHEN k.err > 0.05 THEN 'error_ceiling'
        WHEN a.err > 0 AND k.err / a.err > 1.5 THEN 'error_ratio' WHEN a.p99 > 0 AND k.p99 / a.p99 > 1.3 THEN 'latency_ratio' END AS reason
      FROM m k LEFT JOIN m a ON a.started_at = k.started_at AND a.i = k.i AND a.job = 'inference-api' AND a.scope = 'job' WHERE k.job = 'inference-canary')
SELECT started_at, scope, name, CASE WHEN count(reason) > 0 THEN 'rolled_back' ELSE 'rolled_out' END AS verdict,
  CAST(min(i) FILTER (reason IS NOT NULL) AS INTEGER) AS failed_check, arg_min(reason, i) FILTER (reason IS NOT NULL) AS reason_code
FROM j GROUP BY started_at, scope, name
