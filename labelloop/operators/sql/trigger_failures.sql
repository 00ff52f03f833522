SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, trigger_type, job, error_class,
  count(*) AS failures, trigger_type = 'rollback' AS is_rollback
FROM trigger_events
WHERE status = 'failed' AND error_class IS NOT NULL AND error_class <> '' AND error_class <> 'none'
GROUP BY ALL
