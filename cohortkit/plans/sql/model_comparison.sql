-- Latest run's families on five metrics × 100 (NULL -> 0), in family order.
SELECT model, accuracy, recall, precision, f1, roc_auc FROM (
  SELECT model,
         coalesce(accuracy * 100.0::DOUBLE, 0.0::DOUBLE) AS accuracy, coalesce(recall * 100.0::DOUBLE, 0.0::DOUBLE) AS recall,
         coalesce(precision * 100.0::DOUBLE, 0.0::DOUBLE) AS precision, coalesce(f1_score * 100.0::DOUBLE, 0.0::DOUBLE) AS f1,
         coalesce(roc_auc * 100.0::DOUBLE, 0.0::DOUBLE) AS roc_auc,
         CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                    WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END AS fr
  FROM model_evaluations WHERE run_id = (SELECT max(run_id) FROM model_evaluations)
) ORDER BY fr, model
