SELECT job, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
  count(*) / 300.0 AS rate_all, count(*) FILTER (WHERE status BETWEEN 500 AND 599) / 300.0 AS rate_5xx
FROM requests WHERE handler <> '/metrics' GROUP BY ALL
