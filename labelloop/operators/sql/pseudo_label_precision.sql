WITH stored AS (SELECT image_ref, hex(content) AS content FROM payloads WHERE octet_length(content) > 0),
t AS (
  SELECT coalesce(nullif(data.image, ''), nullif(data.image_url, '')) AS image,
    list_filter(annotations[-1].result, lambda r: len(r.value.choices) > 0)[1].value.choices[1] AS label FROM annotation_tasks),
h AS (
  SELECT image_ref, arg_max(class_name, round_num) AS label FROM samples WHERE source = 'human_label' GROUP BY sample_id, image_ref
    HAVING max(round_num) = (SELECT max(round_num) FROM samples s WHERE s.sample_id = samples.sample_id AND source = 'human_label')
  UNION ALL
  SELECT image_ref, label FROM (SELECT label, CASE WHEN starts_with(image, 's3://') THEN image
              WHEN regexp_matches(lower(image), '^https?://') AND contains(image, '/data/') THEN 's3://trailcam-labeled/' || split_part(image, '/data/', -1)
              ELSE 's3://trailcam-labeled/' || image END AS image_ref FROM t WHERE image IS NOT NULL) JOIN stored USING (image_ref)),
o AS (
  SELECT coalesce(content, 'ref:' || image_ref) AS shown, min(lower(trim(label))) AS label FROM h LEFT JOIN stored USING (image_ref)
  WHERE image_ref <> '' AND lower(trim(label)) NOT IN ('', 'unsure') GROUP BY 1 HAVING count(DISTINCT lower(trim(label))) = 1),
p AS (
  SELECT DISTINCT pl_id, model_version, predicted_class, lower(trim(class_name)) AS name, o.label
  FROM pseudo_labels LEFT JOIN stored USING (image_ref)
  LEFT JOIN o ON image_ref <> '' AND trim(class_name) <> '' AND o.shown = coalesce(content, 'ref:' || image_ref))
SELECT model_version, predicted_class, count(*) AS pseudo_labels, count(label) AS checked, count(*) FILTER (name = label) AS correct,
  count(*) FILTER (name = label) / nullif(count(label), 0) AS precision
FROM p GROUP BY ALL
