SELECT CAST(row_number() OVER (ORDER BY score DESC, pred_id) AS INTEGER) AS rank, pred_id, score
FROM (SELECT DISTINCT pred_id, coalesce(uncertainty_score, 0.0) AS score FROM predictions)
QUALIFY rank <= 100
