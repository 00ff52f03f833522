WITH t AS (
  SELECT id AS task_id, project_id,
    CASE WHEN data.image IS NOT NULL AND data.image <> '' THEN data.image
         WHEN data.image_url IS NOT NULL AND data.image_url <> '' THEN data.image_url END AS image,
    list_filter(annotations[-1].result, lambda r: r.value.choices IS NOT NULL AND len(r.value.choices) > 0)[1].value.choices[1] AS label
  FROM annotation_tasks)
SELECT * FROM t WHERE image IS NOT NULL AND label IS NOT NULL
