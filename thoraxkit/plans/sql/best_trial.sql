-- Per run, the trial with the highest best validation accuracy (ties to the lowest trial id).
WITH logs AS (SELECT DISTINCT * FROM tuning_trials),
v AS (SELECT * FROM logs WHERE metric = 'val_accuracy'),
t AS (
  SELECT run_id, trial_id, max(value) AS best_val_accuracy,
         any_value(epochs) AS epochs, any_value(batch_size) AS batch_size,
         any_value(learning_rate) AS learning_rate, any_value(hidden_units) AS hidden_units
  FROM v GROUP BY run_id, trial_id
),
r AS (
  SELECT v.run_id, v.trial_id, min(v.epoch) AS reached_epoch
  FROM v JOIN t USING (run_id, trial_id) WHERE v.value = t.best_val_accuracy GROUP BY v.run_id, v.trial_id
),
l AS (SELECT run_id, trial_id, max(epoch) AS last_epoch FROM logs GROUP BY run_id, trial_id),
j AS (
  SELECT t.*, r.reached_epoch, l.last_epoch >= t.epochs AS completed,
         row_number() OVER (PARTITION BY t.run_id ORDER BY t.best_val_accuracy DESC, t.trial_id) AS rn
  FROM t JOIN r USING (run_id, trial_id) JOIN l USING (run_id, trial_id)
)
SELECT run_id, trial_id, epochs, batch_size, learning_rate, hidden_units, best_val_accuracy, reached_epoch, completed
FROM j WHERE rn = 1
