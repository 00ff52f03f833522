WITH pool AS (
  SELECT DISTINCT pred_id, image_ref, class_name, confidence, uncertainty_score, coalesce(uncertainty_score, 0.0) AS score
  FROM predictions
  WHERE routing_decision = 'human_review' AND CAST(logged_at AS DATE) BETWEEN DATE '2026-03-30' AND DATE '2026-03-30')
SELECT CAST(row_number() OVER (ORDER BY score DESC, pred_id) AS INTEGER) AS rank, pred_id, image_ref, class_name,
  confidence, uncertainty_score
FROM pool ORDER BY score DESC, pred_id LIMIT 100
