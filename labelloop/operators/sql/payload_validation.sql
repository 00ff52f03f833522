WITH p AS (SELECT image_ref, content, octet_length(content) AS size, hex(content[1:8]) AS head FROM payloads),
f AS (
  SELECT image_ref, size, CASE
      WHEN content IS NULL THEN 'missing' WHEN size > 10485760 THEN 'too_large' WHEN size < 8 THEN 'too_small' END AS r,
    CASE WHEN starts_with(head, 'FFD8FF') THEN 'jpeg' WHEN starts_with(head, '89504E470D0A1A0A') THEN 'png'
      WHEN starts_with(head, '474946383761') OR starts_with(head, '474946383961') THEN 'gif'
      WHEN starts_with(head, '424D') THEN 'bmp' WHEN starts_with(head, '52494646') THEN 'webp'
      WHEN starts_with(head, '49492A00') OR starts_with(head, '4D4D002A') THEN 'tiff' END AS fmt
  FROM p)
SELECT image_ref, CAST(size AS BIGINT) AS size, CASE WHEN coalesce(r, CASE WHEN fmt IS NULL THEN 'unknown_format' END) IS NULL THEN fmt END AS format,
  coalesce(r, CASE WHEN fmt IS NULL THEN 'unknown_format' END) AS reject_reason
FROM f
