WITH b AS (
  SELECT date_trunc('minute', min(ts)) AS a, date_trunc('minute', max(ts)) AS z
  FROM (SELECT ts FROM requests UNION ALL SELECT ts FROM trigger_events)),
ticks AS (SELECT unnest(generate_series(a, z, INTERVAL 1 MINUTE)) AS t FROM b),
err AS (
  SELECT 'high_error_rate' AS rule, r.job, k.t, count_if(r.status BETWEEN 500 AND 599) / count(*) > 0.05 AS hot
  FROM ticks k JOIN requests r ON r.ts > k.t - INTERVAL 5 MINUTE AND r.ts <= k.t
  WHERE r.handler <> '/metrics' GROUP BY ALL),
lat AS (
  SELECT 'high_latency' AS rule, r.job, k.t, quantile_disc(r.duration_s, 0.99) > 2 AS hot
  FROM ticks k JOIN requests r ON r.ts > k.t - INTERVAL 5 MINUTE AND r.ts <= k.t
  WHERE r.handler = '/predict' AND r.duration_s IS NOT NULL GROUP BY ALL),
f AS (
  SELECT * FROM trigger_events
  WHERE status = 'failed' AND error_class IS NOT NULL AND error_class NOT IN ('', 'none')),
fail AS (
  SELECT CASE WHEN f.trigger_type = 'rollback' THEN 'rollback_failure' ELSE 'trigger_failure' END AS rule,
    CAST(NULL AS VARCHAR) AS job, k.t, true AS hot
  FROM ticks k JOIN f ON f.ts > k.t - INTERVAL 1 MINUTE AND f.ts <= k.t GROUP BY ALL),
hot AS (
  SELECT rule, job, t FROM err WHERE hot UNION ALL SELECT rule, job, t FROM lat WHERE hot
  UNION ALL SELECT rule, job, t FROM fail),
isl AS (
  SELECT *, epoch(t) // 60 - row_number() OVER (PARTITION BY rule, job ORDER BY t) AS g FROM hot),
runs AS (SELECT rule, job, min(t) AS s, max(t) AS e, count(*) AS n FROM isl GROUP BY rule, job, g),
holds AS (SELECT * FROM (VALUES ('high_error_rate', 5), ('high_latency', 10), ('trigger_failure', 1),
                                ('rollback_failure', 1)) v(rule, hold))
SELECT runs.rule, runs.job, s + to_minutes(CAST(hold - 1 AS BIGINT)) AS fired_at,
  CASE WHEN e + INTERVAL 1 MINUTE <= (SELECT z FROM b) THEN e + INTERVAL 1 MINUTE END AS resolved_at
FROM runs JOIN holds USING (rule) WHERE n >= hold
