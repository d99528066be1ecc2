-- The latest winner's ten largest importances with percentages and shortened names.
WITH w AS (
  SELECT run_id, model FROM model_evaluations
  WHERE run_id = (SELECT max(run_id) FROM model_evaluations)
  ORDER BY recall DESC, CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                                   WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END, model
  LIMIT 1
), r AS (
  SELECT f.feature, f.importance, row_number() OVER (ORDER BY f.importance DESC, f.feature) AS rank
  FROM feature_weights f JOIN w ON f.run_id = w.run_id AND f.model = w.model
)
SELECT CAST(rank AS INTEGER) AS rank, feature, importance,
       round_even(importance * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS percent,
       CASE WHEN length(feature) > 22 THEN substring(feature, 1, 20) || '…' ELSE feature END AS display_name
FROM r WHERE rank <= 10 ORDER BY rank
