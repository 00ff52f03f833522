WITH r AS (SELECT image_ref, content FROM payloads WHERE content IS NOT NULL AND octet_length(content) > 0),
g AS (SELECT content, count(*) AS group_size, min(image_ref) AS keeper FROM r GROUP BY content HAVING count(*) > 1)
SELECT r.image_ref, g.keeper, g.group_size, r.image_ref = g.keeper AS is_keeper FROM r JOIN g ON r.content = g.content
