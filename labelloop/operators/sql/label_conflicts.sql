WITH s AS (SELECT round_num, sample_id, class_name, image_ref, coalesce(CASE WHEN octet_length(content) > 0 THEN hex(content) END, 'ref:' || image_ref) AS shown
  FROM samples LEFT JOIN payloads USING (image_ref) WHERE image_ref <> ''),
g AS (SELECT round_num, shown, min(image_ref) AS picture, count(*) AS group_size, count(DISTINCT class_name) AS classes FROM s GROUP BY ALL)
SELECT round_num, sample_id, class_name, picture, group_size, classes, count(*) OVER (PARTITION BY round_num, shown, class_name) AS votes
FROM s JOIN g USING (round_num, shown) WHERE classes > 1
