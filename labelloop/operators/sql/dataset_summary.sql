SELECT round_num, 'total' AS dimension, 'all' AS value, count(*) AS rows FROM samples GROUP BY round_num
UNION ALL SELECT round_num, 'source', source, count(*) FROM samples GROUP BY round_num, source
UNION ALL SELECT round_num, 'class_name', class_name, count(*) FROM samples GROUP BY round_num, class_name
