SELECT project_id, count(*) AS tasks, count(*) FILTER (WHERE len(annotations) > 0) AS annotated_tasks,
  CAST(coalesce(sum(len(annotations)), 0) AS BIGINT) AS annotations,
  CAST(coalesce(sum(len(predictions)), 0) AS BIGINT) AS predictions
FROM annotation_tasks GROUP BY project_id
