WITH p AS (SELECT source_file, coalesce(nullif(class_name, ''), CAST(predicted_class AS VARCHAR)) AS label FROM pseudo_labels),
c AS (SELECT label, count(*) AS c FROM p GROUP BY label),
s AS (SELECT sum(c) AS n, arg_min(label, (-c, label)) AS top_label, max(c) / sum(c) AS top_share FROM c),
g AS (
  SELECT *, CASE WHEN n < 50 THEN 'too_few_samples' WHEN top_share > 0.8 THEN 'class_imbalance'
    WHEN n / (20000 + n) > 0.3 THEN 'ratio_exceeded' END AS reason_code FROM s)
SELECT reason_code IS NULL AS passed, reason_code, CAST(n AS BIGINT) AS n, top_label, top_share,
  CASE WHEN reason_code IS NULL THEN (SELECT count(DISTINCT source_file) FROM p) ELSE 0 END AS files_consumed,
  reason_code IS NULL AS retrain_requested
FROM g
