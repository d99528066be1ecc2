-- Each family's recall per run with the previous run's recall, the change and the run's winner.
WITH w AS (
  SELECT run_id, model FROM (
    SELECT run_id, model, row_number() OVER (PARTITION BY run_id ORDER BY recall DESC,
             CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                        WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END, model) AS rn
    FROM model_evaluations
  ) WHERE rn = 1
), t AS (
  SELECT e.model, e.run_id, e.trained_at, e.recall,
         lag(e.recall) OVER (PARTITION BY e.model ORDER BY e.run_id) AS previous_recall,
         w.model IS NOT NULL AS is_winner
  FROM model_evaluations e LEFT JOIN w ON e.run_id = w.run_id AND e.model = w.model
)
SELECT model, run_id, trained_at, recall, previous_recall, recall - previous_recall AS change, is_winner
FROM t
ORDER BY CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                    WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END, model, run_id
