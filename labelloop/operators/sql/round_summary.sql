WITH ids AS (SELECT DISTINCT round_num, sample_id FROM samples),
r AS (SELECT round_num, count(*) AS rows FROM samples GROUP BY round_num),
acc AS (
  SELECT round_num, avg(CASE WHEN list_position(probabilities, list_max(probabilities)) - 1 = label
    THEN 1.0 ELSE 0.0 END) AS accuracy FROM samples WHERE probabilities IS NOT NULL GROUP BY round_num),
per AS (
  SELECT r.round_num, r.rows,
    (SELECT count(*) FROM ids a WHERE a.round_num = r.round_num AND NOT EXISTS (
      SELECT 1 FROM ids b WHERE b.round_num = r.round_num - 1 AND b.sample_id = a.sample_id)) AS added,
    (SELECT count(*) FROM ids a WHERE a.round_num = r.round_num - 1 AND NOT EXISTS (
      SELECT 1 FROM ids b WHERE b.round_num = r.round_num AND b.sample_id = a.sample_id)) AS removed,
    acc.accuracy
  FROM r LEFT JOIN acc ON acc.round_num = r.round_num)
SELECT round_num, rows, added, removed, accuracy,
  (SELECT accuracy FROM per ORDER BY round_num LIMIT 1) AS first_accuracy,
  (SELECT accuracy FROM per ORDER BY round_num DESC LIMIT 1) AS last_accuracy,
  (SELECT max(accuracy) FROM per) AS best_accuracy,
  (SELECT CAST(min(round_num) AS INTEGER) FROM per WHERE accuracy = (SELECT max(accuracy) FROM per)) AS best_round,
  (SELECT accuracy FROM per ORDER BY round_num DESC LIMIT 1) - (SELECT accuracy FROM per ORDER BY round_num LIMIT 1) AS improvement
FROM per
