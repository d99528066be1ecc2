-- Recall per fold from out-of-fold scores, in fold order, with mean and population sd (4 places).
WITH h AS (
  SELECT run_id, model, fold, CASE WHEN label = 'Yes' THEN 1 ELSE 0 END AS a, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS p
  FROM holdout_scores WHERE fold IS NOT NULL
), f AS (
  SELECT run_id, model, fold,
         CASE WHEN count(*) FILTER (WHERE a = 1) = 0 THEN 0.0
              ELSE count(*) FILTER (WHERE a = 1 AND p = 1) / count(*) FILTER (WHERE a = 1) END AS r
  FROM h GROUP BY run_id, model, fold
)
SELECT run_id, model, list(r ORDER BY fold) AS fold_recalls,
       round_even(avg(r) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS cv_recall_mean,
       round_even(stddev_pop(r) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS cv_recall_std
FROM f GROUP BY run_id, model
