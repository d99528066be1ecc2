-- The latest run's winner, every family's stored metrics, its dataset size and the winner's top 20 importances.
WITH latest AS (
  SELECT * FROM model_evaluations WHERE run_id = (SELECT max(run_id) FROM model_evaluations)
), ranked AS (
  SELECT *, CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                       WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END AS fr
  FROM latest
), w AS (
  SELECT run_id, model FROM ranked ORDER BY recall DESC, fr, model LIMIT 1
), fi AS (
  SELECT f.feature, f.importance, row_number() OVER (ORDER BY f.importance DESC, f.feature) AS rank
  FROM feature_weights f JOIN w ON f.run_id = w.run_id AND f.model = w.model
)
SELECT (SELECT model FROM w) AS model_name,
       (SELECT list({'model': model, 'accuracy': accuracy, 'recall': recall, 'precision': precision,
                     'f1_score': f1_score, 'roc_auc': roc_auc, 'cv_recall_mean': cv_recall_mean,
                     'cv_recall_std': cv_recall_std} ORDER BY fr, model) FROM ranked) AS metrics,
       (SELECT max(dataset_size) FROM latest) AS dataset_size,
       coalesce((SELECT list({'feature': feature, 'importance': importance} ORDER BY rank) FROM fi WHERE rank <= 20), [])
         AS feature_importances
