-- Per run and model: holdout metrics and matrix, fold recalls, sizes and the run's winner by unrounded recall.
WITH h AS (
  SELECT run_id, model, fold, score, CASE WHEN label = 'Yes' THEN 1 ELSE 0 END AS a, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS p
  FROM holdout_scores
), c AS (
  SELECT run_id, model,
         count(*) FILTER (WHERE a = 0 AND p = 0 AND fold IS NULL) AS tn, count(*) FILTER (WHERE a = 0 AND p = 1 AND fold IS NULL) AS fp,
         count(*) FILTER (WHERE a = 1 AND p = 0 AND fold IS NULL) AS fn, count(*) FILTER (WHERE a = 1 AND p = 1 AND fold IS NULL) AS tp,
         count(*) FILTER (WHERE fold IS NULL) AS test_size, count(*) FILTER (WHERE fold IS NOT NULL) AS train_size
  FROM h GROUP BY run_id, model
), m AS (
  SELECT *, CASE WHEN test_size = 0 THEN 0.0 ELSE (tp + tn) / test_size END AS exact_accuracy,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS exact_recall,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS exact_precision
  FROM c
), f AS (
  SELECT run_id, model, fold, coalesce(count(*) FILTER (WHERE a = 1 AND p = 1) / nullif(count(*) FILTER (WHERE a = 1), 0), 0.0) AS r
  FROM h WHERE fold IS NOT NULL GROUP BY run_id, model, fold
), cv AS (
  SELECT run_id, model, avg(r) AS fold_mean, stddev_pop(r) AS fold_sd FROM f GROUP BY run_id, model
), pairs AS (
  SELECT p.run_id, p.model, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM h p JOIN h n ON p.run_id = n.run_id AND p.model = n.model AND p.a = 1 AND n.a = 0 AND p.fold IS NULL AND n.fold IS NULL
  GROUP BY p.run_id, p.model
)
SELECT run_id, model,
       round_even(exact_accuracy * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS accuracy,
       round_even(exact_recall * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS recall,
       round_even(exact_precision * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS precision,
       round_even(coalesce(2.0 * exact_precision * exact_recall / nullif(exact_precision + exact_recall, 0), 0.0)
                  * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS f1_score,
       round_even(coalesce(auc, 0.0) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS roc_auc,
       round_even(fold_mean * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS cv_recall_mean,
       round_even(fold_sd * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS cv_recall_std,
       [[tn, fp], [fn, tp]] AS confusion_matrix, train_size, test_size,
       row_number() OVER (PARTITION BY run_id ORDER BY exact_recall DESC,
           CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                      WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END, model) = 1 AS is_best
FROM m LEFT JOIN cv USING (run_id, model) LEFT JOIN pairs USING (run_id, model)
