WITH r AS (SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, job, status, duration_s
           FROM requests WHERE handler <> '/metrics'),
j AS (SELECT window_start, job, count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS err,
        quantile_disc(duration_s, 0.99) AS p99 FROM r GROUP BY ALL),
w AS (SELECT window_start,
        max(err) FILTER (WHERE job = 'inference-api') AS champion_error,
        max(err) FILTER (WHERE job = 'inference-canary') AS canary_error,
        max(p99) FILTER (WHERE job = 'inference-api') AS champion_p99,
        max(p99) FILTER (WHERE job = 'inference-canary') AS canary_p99 FROM j GROUP BY window_start),
x AS (SELECT *, CASE WHEN canary_error IS NULL OR canary_p99 IS NULL THEN NULL
        WHEN canary_error > 0.05 THEN 'error_ceiling'
        WHEN champion_error > 0 AND canary_error / champion_error > 1.5 THEN 'error_ratio'
        WHEN champion_p99 > 0 AND canary_p99 / champion_p99 > 1.3 THEN 'latency_ratio' END AS reason_code FROM w)
SELECT window_start, champion_error, canary_error, champion_p99, canary_p99, reason_code IS NULL AS passed, reason_code FROM x
