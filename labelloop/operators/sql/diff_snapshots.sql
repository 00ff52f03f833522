WITH v AS (
  SELECT round_num, sample_id, {'image_ref': image_ref, 'class_name': class_name, 'label': label,
    'source': source, 'features': features, 'probabilities': probabilities} AS v FROM samples),
rounds AS (SELECT DISTINCT round_num FROM samples),
j AS (
  SELECT coalesce(a.round_num, b.round_num + 1) AS round_num, coalesce(a.sample_id, b.sample_id) AS sample_id,
    a.v AS av, b.v AS bv
  FROM v a FULL OUTER JOIN v b ON a.round_num = b.round_num + 1 AND a.sample_id = b.sample_id)
SELECT round_num, sample_id, CASE WHEN bv IS NULL THEN 'added' WHEN av IS NULL THEN 'deleted' ELSE 'modified' END AS change
FROM j WHERE round_num IN (SELECT round_num FROM rounds) AND round_num > (SELECT min(round_num) FROM rounds)
  AND (av IS NULL OR bv IS NULL OR av IS DISTINCT FROM bv)
