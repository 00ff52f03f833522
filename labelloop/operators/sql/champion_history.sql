WITH e AS (SELECT DISTINCT * FROM run_epochs),
rs AS (
  SELECT run_id, CAST(count(DISTINCT epoch) AS INTEGER) AS epochs,
    max(val_accuracy) AS best_val_accuracy
  FROM e GROUP BY run_id),
lastep AS (SELECT run_id, max(epoch) AS le FROM e GROUP BY run_id),
best AS (
  SELECT e.run_id, CAST(min(epoch) AS INTEGER) AS best_epoch FROM e JOIN rs ON e.run_id = rs.run_id
  WHERE e.val_accuracy = rs.best_val_accuracy GROUP BY e.run_id),
summary AS (
  SELECT rs.run_id, rs.epochs, e.train_loss, e.train_accuracy, e.val_loss, e.val_accuracy,
    rs.best_val_accuracy, best.best_epoch
  FROM rs JOIN lastep l ON l.run_id = rs.run_id JOIN e ON e.run_id = rs.run_id AND e.epoch = l.le
  LEFT JOIN best ON best.run_id = rs.run_id)
, v AS (
  SELECT m.model_name, m.version, s.best_val_accuracy AS bva,
    coalesce(s.best_val_accuracy IS NOT NULL AND coalesce(s.best_val_accuracy, 0) >= 0.7
      AND NOT coalesce(s.val_loss - s.train_loss > 0.15, false), false) AS eligible
  FROM model_versions m LEFT JOIN summary s ON s.run_id = m.run_id),
p AS (
  SELECT *, eligible AND (max(CASE WHEN eligible THEN bva END) OVER (PARTITION BY model_name ORDER BY version
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
    OR bva > max(CASE WHEN eligible THEN bva END) OVER (PARTITION BY model_name ORDER BY version
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS promoted FROM v)
SELECT model_name, version, eligible, promoted,
  last_value(CASE WHEN promoted THEN version END IGNORE NULLS) OVER (PARTITION BY model_name ORDER BY version
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS champion_after FROM p
