WITH r AS (SELECT CAST(timestamp AS DATE) AS day, coalesce(nullif(class_name, ''), CAST(predicted_class AS VARCHAR)) AS label FROM pseudo_labels),
c AS (SELECT day, label, count(*) AS c FROM r GROUP BY ALL),
g AS (SELECT day, sum(c) AS n, arg_min(label, (-c, label)) AS top_label, max(c) AS top_c,
        map_from_entries(list((label, c))) AS distribution FROM c GROUP BY day)
SELECT day, CAST(n AS BIGINT) AS n, top_label, top_c / n AS top_share,
  (CASE WHEN n < 50 THEN 'too_few_samples' WHEN top_c / n > 0.8 THEN 'class_imbalance'
        WHEN n / (5000.0 + n) > 0.3 THEN 'ratio_exceeded' END) IS NULL AS passed,
  CASE WHEN n < 50 THEN 'too_few_samples' WHEN top_c / n > 0.8 THEN 'class_imbalance'
       WHEN n / (5000.0 + n) > 0.3 THEN 'ratio_exceeded' END AS reason_code,
  distribution
FROM g
