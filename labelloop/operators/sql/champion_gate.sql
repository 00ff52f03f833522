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
, ch AS (
  SELECT m.model_name, m.version AS challenger_version, s.best_val_accuracy AS challenger_metric
  FROM model_versions m LEFT JOIN summary s ON s.run_id = m.run_id WHERE list_contains(m.aliases, 'challenger')),
cp AS (
  SELECT m.model_name, m.version AS champion_version, s.best_val_accuracy AS champion_metric
  FROM model_versions m LEFT JOIN summary s ON s.run_id = m.run_id WHERE list_contains(m.aliases, 'champion')),
j AS (
  SELECT ch.*, cp.champion_version, cp.champion_metric,
    CASE WHEN challenger_metric IS NULL THEN 'missing_challenger_metric'
      WHEN cp.champion_version IS NULL OR champion_metric IS NULL THEN 'no_champion'
      WHEN challenger_metric > champion_metric + 0.0 THEN 'better' ELSE 'not_better' END AS reason_code
  FROM ch LEFT JOIN cp ON ch.model_name = cp.model_name)
SELECT model_name, challenger_version, champion_version, challenger_metric, champion_metric,
  reason_code IN ('no_champion', 'better') AS passed, reason_code FROM j
