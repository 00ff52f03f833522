SELECT model_version, coalesce(class_name, CAST(predicted_class AS VARCHAR)) AS label, count(*) AS predictions
FROM (SELECT DISTINCT pred_id, model_version, class_name, predicted_class FROM predictions)
GROUP BY ALL
