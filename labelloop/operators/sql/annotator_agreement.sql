WITH a AS (SELECT id, unnest(annotations) AS a FROM annotation_tasks),
l AS (SELECT id, row_number() OVER () AS k, a.completed_by AS annotator,
  regexp_replace(lower(list_filter(a.result, lambda r: len(r.value.choices) > 0)[1].value.choices[1]), '^\s+|\s+$', '', 'g') AS label FROM a),
c AS (SELECT * FROM l WHERE annotator IS NOT NULL AND label <> ''),
p AS (SELECT x.annotator, count(*) AS pairs, count(*) FILTER (x.label = y.label) AS agreed FROM c x JOIN c y ON x.id = y.id AND x.annotator <> y.annotator GROUP BY x.annotator)
SELECT annotator, count(*) AS annotations, coalesce(any_value(pairs), 0) AS pairs, coalesce(any_value(agreed), 0) AS agreed, any_value(agreed) / any_value(pairs) AS agreement
FROM c LEFT JOIN p USING (annotator) GROUP BY annotator
