WITH t AS (SELECT coalesce(nullif(data.image, ''), nullif(data.image_url, '')) AS image FROM annotation_tasks),
n AS (
  SELECT image_ref FROM pseudo_labels UNION ALL SELECT image_ref FROM samples UNION ALL
  SELECT CASE WHEN starts_with(image, 's3://') THEN image
              WHEN regexp_matches(lower(image), '^https?://') AND contains(image, '/data/') THEN 's3://trailcam-labeled/' || split_part(image, '/data/', -1)
              ELSE 's3://trailcam-labeled/' || image END FROM t WHERE image IS NOT NULL),
c AS (SELECT image_ref, count(*) AS refs FROM n WHERE image_ref <> '' GROUP BY 1)
SELECT image_ref, 'unused' AS state, CAST(octet_length(content) AS BIGINT) AS bytes, CAST(0 AS BIGINT) AS "references", uploaded_at
FROM payloads p WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.image_ref = p.image_ref)
  AND NOT EXISTS (SELECT 1 FROM predictions d WHERE d.image_ref = p.image_ref AND d.image_ref <> '')
UNION ALL
SELECT c.image_ref, 'missing', CAST(octet_length(content) AS BIGINT), refs, uploaded_at
FROM c LEFT JOIN payloads p ON p.image_ref = c.image_ref WHERE coalesce(octet_length(content), 0) = 0
