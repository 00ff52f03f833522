WITH a AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0]::DOUBLE[]) AS a), r AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS r),
s AS (SELECT round_num, list_max(probabilities) AS c, coalesce(list_position(probabilities, list_max(probabilities)) - 1 = label, false) AS ok,
  CASE WHEN len(probabilities) <= 1 THEN 0 ELSE -list_sum(list_transform(list_filter(probabilities, lambda p: p > 0), lambda p: p * ln(p))) / ln(len(probabilities)) END AS u
  FROM samples WHERE len(probabilities) > 0)
SELECT round_num, CAST(a AS DECIMAL(3,2)) AS auto_threshold, CAST(r AS DECIMAL(3,2)) AS review_threshold, count(*) FILTER (c >= a) AS auto_rows,
  count(*) FILTER (c >= a AND NOT ok) AS wrong_auto, count(*) FILTER (c >= a AND ok) / nullif(count(*) FILTER (c >= a), 0) AS auto_precision,
  count(*) FILTER (c < a AND u >= r) AS review_rows, count(*) FILTER (c < a AND coalesce(u, 0) < r) AS discard_rows
FROM s, a, r GROUP BY round_num, a, r
