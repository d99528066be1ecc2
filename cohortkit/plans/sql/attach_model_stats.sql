-- Every logged score with its run's winner and the winner's metrics × 100 (NULL -> 0).
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY recall DESC,
             CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                        WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END, model) AS rn
    FROM model_evaluations
  ) WHERE rn = 1
)
SELECT h.run_id, h.model, h.record_id, h.score,
       CASE WHEN w.model IS NULL
            THEN {'name': 'Unknown', 'accuracy': 0.0::DOUBLE, 'recall': 0.0::DOUBLE, 'precision': 0.0::DOUBLE, 'roc_auc': 0.0::DOUBLE}
            ELSE {'name': w.model,
                  'accuracy': coalesce(w.accuracy * 100.0::DOUBLE, 0.0::DOUBLE),
                  'recall': coalesce(w.recall * 100.0::DOUBLE, 0.0::DOUBLE),
                  'precision': coalesce(w.precision * 100.0::DOUBLE, 0.0::DOUBLE),
                  'roc_auc': coalesce(w.roc_auc * 100.0::DOUBLE, 0.0::DOUBLE)} END AS model_stats
FROM holdout_scores h LEFT JOIN w ON h.run_id = w.run_id
