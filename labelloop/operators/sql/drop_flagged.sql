WITH img AS (
  SELECT image_ref, CASE WHEN shaped THEN width END AS w, CASE WHEN shaped THEN height END AS h, hex(pixels) AS hx,
    CASE WHEN shaped THEN width * height ELSE octet_length(pixels) // 3 END AS n
  FROM (SELECT *, coalesce(width > 0 AND height > 0 AND octet_length(pixels) >= width * height * 3, false) AS shaped
    FROM payloads WHERE pixels IS NOT NULL)),
px AS (
  SELECT image_ref, w, h, n, i,
    (0.299 * ('0x' || substr(hx, 6 * i + 1, 2))::INTEGER + 0.587 * ('0x' || substr(hx, 6 * i + 3, 2))::INTEGER
      + 0.114 * ('0x' || substr(hx, 6 * i + 5, 2))::INTEGER) / 255 AS l
  FROM img, range(0, n) t(i)),
st AS (
  SELECT image_ref, any_value(w) AS w, any_value(h) AS h, quantile_cont(l, 0.99) AS dark_score,
    1 - quantile_cont(l, 0.05) AS light_score, list(255 * l ORDER BY i) AS v
  FROM px GROUP BY image_ref),
hist AS (
  SELECT image_ref, -sum(c * log2(c)) / 8 AS low_information_score FROM (
    SELECT image_ref, count(*) / any_value(n) AS c FROM px GROUP BY image_ref, least(255, floor(256 * l)))
  GROUP BY image_ref),
lap AS (
  SELECT image_ref, CASE WHEN w >= 3 AND h >= 3 THEN least(1, stddev_pop(4 * v[k + 1] - v[k + 1 - w] - v[k + 1 + w] - v[k] - v[k + 2]) / 100) END AS blurry_score
  FROM st, range(0, w * h) t(k)
  WHERE w < 3 OR h < 3 OR (k // w BETWEEN 1 AND h - 2 AND k % w BETWEEN 1 AND w - 2)
  GROUP BY image_ref, w, h),
sc AS (
  SELECT img.image_ref, dark_score, light_score, low_information_score, blurry_score,
    greatest(img.w / img.h, img.h / img.w) AS aspect_ratio
  FROM img LEFT JOIN st USING (image_ref) LEFT JOIN hist USING (image_ref) LEFT JOIN lap USING (image_ref)),
sz AS (
  SELECT image_ref, size < p25 - 3 * (p75 - p25) OR size > p75 + 3 * (p75 - p25) AS odd FROM (
    SELECT image_ref, sqrt(width * height) AS size FROM payloads WHERE width IS NOT NULL AND height IS NOT NULL),
    (SELECT quantile_cont(sqrt(width * height), 0.25) AS p25, quantile_cont(sqrt(width * height), 0.75) AS p75
     FROM payloads WHERE width IS NOT NULL AND height IS NOT NULL)),
dup AS (
  SELECT image_ref FROM payloads WHERE content IS NOT NULL AND octet_length(content) > 0 AND content IN (
    SELECT content FROM payloads WHERE content IS NOT NULL AND octet_length(content) > 0 GROUP BY content HAVING count(*) > 1)),
flags AS (
  SELECT sc.image_ref, coalesce(dark_score < 0.05, false) AS dark, coalesce(light_score < 0.05, false) AS light,
    coalesce(low_information_score < 0.15, false) AS low_information, coalesce(blurry_score < 0.3, false) AS blurry,
    coalesce(aspect_ratio > 3, false) AS odd_aspect_ratio, coalesce(sz.odd, false) AS odd_size,
    dup.image_ref IS NOT NULL AS exact_duplicates
  FROM sc LEFT JOIN sz USING (image_ref) LEFT JOIN dup USING (image_ref)),
anyf AS (SELECT *, dark OR light OR low_information OR blurry OR odd_aspect_ratio OR odd_size OR exact_duplicates AS any_issue FROM flags)
SELECT s.sample_id, s.image_ref, s.label FROM samples s
WHERE s.round_num = 5 AND s.image_ref NOT IN (SELECT image_ref FROM anyf WHERE any_issue)
