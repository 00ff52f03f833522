WITH p AS (SELECT DISTINCT pred_id, confidence, uncertainty_score FROM predictions),
v AS (
  SELECT 'confidence' AS metric, confidence AS x FROM p WHERE confidence IS NOT NULL
  UNION ALL
  SELECT 'uncertainty_score', uncertainty_score FROM p WHERE uncertainty_score IS NOT NULL),
b AS (
  SELECT 'confidence' AS metric, unnest(['0.1','0.2','0.3','0.4','0.5','0.6','0.7','0.8','0.9','0.95','0.99','1','+Inf']) AS le
  UNION ALL
  SELECT 'uncertainty_score', unnest(['0.05','0.1','0.2','0.3','0.4','0.5','0.6','0.7','0.8','0.9','1','+Inf'])),
t AS (SELECT metric, count(*) AS total_count, sum(x) AS total_sum FROM v GROUP BY metric)
SELECT b.metric, b.le,
  (SELECT count(*) FROM v WHERE v.metric = b.metric AND (b.le = '+Inf' OR v.x <= CAST(b.le AS DOUBLE))) AS cumulative,
  t.total_count, t.total_sum
FROM b JOIN t USING (metric)
