WITH l AS (
  SELECT id AS task_id,
    CASE WHEN data.image IS NOT NULL AND data.image <> '' THEN data.image
         WHEN data.image_url IS NOT NULL AND data.image_url <> '' THEN data.image_url END AS image,
    list_filter(annotations[-1].result, lambda r: r.value.choices IS NOT NULL AND len(r.value.choices) > 0)[1].value.choices[1] AS label
  FROM annotation_tasks)
SELECT 'human_label' AS source, task_id AS origin_id, image AS image_ref, label FROM l
WHERE image IS NOT NULL AND label IS NOT NULL
UNION ALL
SELECT 'pseudo_label', pl_id, image_ref, coalesce(nullif(class_name, ''), CAST(predicted_class AS VARCHAR))
FROM pseudo_labels WHERE image_ref IS NOT NULL AND image_ref <> ''
