WITH p AS (
  SELECT event_id, received_at, body,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM annotation_events)
SELECT event_id, received_at,
  j ->> 'action' AS action,
  CASE json_type(j -> 'task') WHEN 'OBJECT' THEN TRY_CAST(j -> 'task' ->> 'id' AS BIGINT)
       WHEN 'UBIGINT' THEN CAST(j ->> 'task' AS BIGINT) WHEN 'BIGINT' THEN CAST(j ->> 'task' AS BIGINT) END AS task_id,
  CASE json_type(j -> 'project') WHEN 'OBJECT' THEN TRY_CAST(j -> 'project' ->> 'id' AS BIGINT)
       WHEN 'UBIGINT' THEN CAST(j ->> 'project' AS BIGINT) WHEN 'BIGINT' THEN CAST(j ->> 'project' AS BIGINT) END AS project_id,
  j IS NOT NULL AS valid
FROM p
