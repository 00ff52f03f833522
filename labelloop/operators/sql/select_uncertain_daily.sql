SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, pred_id) AS INTEGER) AS rank, pred_id, score
FROM (SELECT DISTINCT CAST(logged_at AS DATE) AS day, pred_id, coalesce(uncertainty_score, 0.0) AS score
      FROM predictions WHERE routing_decision = 'human_review')
QUALIFY rank <= 100
