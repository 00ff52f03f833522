SELECT job, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_rate
FROM requests WHERE handler <> '/metrics' GROUP BY ALL
