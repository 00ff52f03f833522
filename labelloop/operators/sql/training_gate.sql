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
SELECT run_id, best_val_accuracy, val_loss - train_loss AS gap,
  len(list_filter([CASE WHEN coalesce(best_val_accuracy, 0) < 0.7 THEN 'accuracy_too_low' END,
    CASE WHEN val_loss - train_loss > 0.15 THEN 'overfit' END], lambda x: x IS NOT NULL)) = 0 AS passed,
  list_filter([CASE WHEN coalesce(best_val_accuracy, 0) < 0.7 THEN 'accuracy_too_low' END,
    CASE WHEN val_loss - train_loss > 0.15 THEN 'overfit' END], lambda x: x IS NOT NULL) AS failures
FROM summary
