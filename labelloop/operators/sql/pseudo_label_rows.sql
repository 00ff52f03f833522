SELECT DISTINCT pred_id, image_ref,
  coalesce(nullif(class_name, ''), CAST(predicted_class AS VARCHAR), 'unknown') AS label,
  confidence, model_version
FROM predictions
WHERE routing_decision = 'auto_accumulate' AND image_ref IS NOT NULL AND image_ref <> ''
