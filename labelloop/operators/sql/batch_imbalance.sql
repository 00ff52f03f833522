WITH c AS (SELECT source_file, predicted_class, count(*) AS c FROM pseudo_labels GROUP BY ALL),
g AS (SELECT source_file, sum(c) AS rows, arg_min(predicted_class, (-c, predicted_class)) AS top_class, max(c) AS top_c FROM c GROUP BY source_file)
SELECT source_file, CAST(rows AS BIGINT) AS rows, top_class, top_c / rows AS top_share, top_c / rows > 0.8 AS imbalanced FROM g
