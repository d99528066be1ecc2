-- Winning family per run by recall; ties to the earlier family, others after by name.
SELECT run_id, best_model, best_recall, family_count FROM (
  SELECT run_id, model AS best_model, recall AS best_recall,
         count(DISTINCT model) OVER (PARTITION BY run_id) AS family_count,
         row_number() OVER (PARTITION BY run_id ORDER BY recall DESC,
             CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                        WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END, model) AS rn
  FROM model_evaluations
) WHERE rn = 1
