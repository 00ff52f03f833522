SELECT round_num, count(*) AS rows,
  avg(-ln(greatest(probabilities[label + 1], 1e-15))) AS loss,
  avg(CASE WHEN list_position(probabilities, list_max(probabilities)) - 1 = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM samples WHERE probabilities IS NOT NULL GROUP BY round_num
