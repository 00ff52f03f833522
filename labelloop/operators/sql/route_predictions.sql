SELECT DISTINCT pred_id,
  CASE WHEN confidence IS NULL OR uncertainty_score IS NULL OR isnan(confidence) OR isnan(uncertainty_score) THEN NULL
       WHEN confidence >= 0.95 THEN 'auto_accumulate'
       WHEN uncertainty_score >= 0.5 THEN 'human_review'
       ELSE 'discard' END AS route
FROM predictions
