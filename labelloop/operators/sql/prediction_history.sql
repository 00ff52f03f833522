WITH p AS (SELECT pred_id, min(CAST(ts AS DATE)) AS day, min(CAST(logged_at AS DATE)) AS delivered FROM predictions GROUP BY pred_id)
SELECT day, count(*) AS rows, count(*) FILTER (delivered > day) AS late_rows, count(DISTINCT delivered) AS deliveries, max(delivered) AS last_delivery
FROM p GROUP BY day
