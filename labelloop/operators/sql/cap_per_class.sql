SELECT sample_id, class_name, CAST(row_number() OVER (PARTITION BY class_name ORDER BY sample_id) AS INTEGER) AS rank
FROM samples WHERE round_num = 5
QUALIFY rank <= 100
