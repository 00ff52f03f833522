SELECT pred_id,
  CASE WHEN len(probabilities) <= 1 THEN 0.0
       ELSE -coalesce(list_sum(list_transform(list_filter(probabilities, lambda p: p > 0), lambda p: p * ln(p))), 0.0)
            / ln(len(probabilities)) END AS uncertainty
FROM (SELECT DISTINCT pred_id, probabilities FROM predictions)
