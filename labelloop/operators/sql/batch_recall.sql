WITH c AS (SELECT source_file, predicted_class, count(*) AS c FROM pseudo_labels GROUP BY ALL),
f AS (SELECT source_file, arg_min(predicted_class, (-c, predicted_class)) AS top_class FROM c GROUP BY source_file HAVING max(c) / sum(c) > 0.8),
b AS (SELECT image_ref, min((source_file, top_class)) AS b FROM pseudo_labels JOIN f USING (source_file) WHERE image_ref <> '' GROUP BY image_ref)
SELECT round_num, sample_id, image_ref, class_name, b[1] AS source_file, b[2] AS top_class FROM samples JOIN b USING (image_ref) WHERE source = 'pseudo_label'
