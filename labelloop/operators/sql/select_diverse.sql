WITH RECURSIVE pool AS (
  SELECT pred_id, coalesce(uncertainty_score, 0.0) AS u
  FROM (SELECT DISTINCT pred_id, uncertainty_score FROM predictions WHERE routing_decision = 'human_review')),
scaled AS (
  SELECT pred_id, (u - min(u) OVER ()) / (max(u) OVER () - min(u) OVER ()) AS z FROM pool),
steps(k, ids, zs) AS (
  SELECT 1, [pred_id], [z] FROM (SELECT pred_id, z FROM scaled ORDER BY z DESC, pred_id LIMIT 1)
  UNION ALL
  SELECT k + 1, list_append(ids, nxt.pred_id), list_append(zs, nxt.z)
  FROM steps, LATERAL (
    SELECT pred_id, z FROM scaled
    WHERE NOT list_contains(steps.ids, pred_id)
    ORDER BY 0.3 * z + 0.7 * list_min(list_transform(steps.zs, lambda q: abs(z - q))) DESC, pred_id
    LIMIT 1) nxt
  WHERE k < 20)
SELECT CAST(i AS INTEGER) AS pick_order, ids[i] AS pred_id, zs[i] AS z
FROM (SELECT ids, zs FROM steps ORDER BY k DESC LIMIT 1), range(1, 21) r(i)
WHERE i <= len(ids)
