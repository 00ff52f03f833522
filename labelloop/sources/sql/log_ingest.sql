WITH sel AS (
  SELECT *, CAST(nullif(regexp_extract(object_key, '(?:^|/)(?:date=)?(\d{4}-\d{2}-\d{2})/[^/]+$', 1), '') AS DATE) AS date
  FROM log_lines WHERE ends_with(object_key, '.jsonl')),
win AS (SELECT * FROM sel WHERE date BETWEEN DATE '2026-03-30' AND DATE '2026-03-30' AND trim(line) <> ''),
flag AS (SELECT *, NOT (coalesce(json_valid(line), false) AND starts_with(trim(line), '{')) AS malformed FROM win),
stats AS (SELECT count(*) AS n, count_if(malformed) AS bad FROM flag),
good AS (SELECT * FROM flag WHERE NOT malformed AND (SELECT bad / n FROM stats) <= 0.1)
SELECT line_id, object_key, date,
  CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMP) END AS ts,
  CASE WHEN json_type(line, '$.predicted_class') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.predicted_class') AS INTEGER)
       WHEN json_type(line, '$.predicted_class') = 'VARCHAR' THEN TRY_CAST(json_extract_string(line, '$.predicted_class') AS INTEGER) END AS predicted_class,
  CASE WHEN json_type(line, '$.class_name') = 'VARCHAR' THEN json_extract_string(line, '$.class_name') END AS class_name,
  CASE WHEN json_type(line, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.confidence') AS DOUBLE) END AS confidence,
  CASE WHEN json_type(line, '$.probabilities') = 'ARRAY' THEN TRY_CAST(json_extract(line, '$.probabilities') AS DOUBLE[]) END AS probabilities,
  CASE WHEN json_type(line, '$.model_version') = 'VARCHAR' THEN json_extract_string(line, '$.model_version') END AS model_version,
  CASE WHEN json_type(line, '$.mlflow_run_id') = 'VARCHAR' THEN json_extract_string(line, '$.mlflow_run_id') END AS mlflow_run_id,
  CASE WHEN json_type(line, '$.uncertainty_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.uncertainty_score') AS DOUBLE) END AS uncertainty_score,
  CASE WHEN json_type(line, '$.routing_decision') = 'VARCHAR' THEN json_extract_string(line, '$.routing_decision') END AS routing_decision
FROM good
