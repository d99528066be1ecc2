-- Accuracy and class-1 recall, precision, F1 of holdout predictions, half-even to 4 places.
WITH h AS (
  SELECT run_id, model, CASE WHEN label = 'Yes' THEN 1 ELSE 0 END AS a, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS p
  FROM holdout_scores WHERE fold IS NULL
), c AS (
  SELECT run_id, model,
         count(*) FILTER (WHERE a = 0 AND p = 0) AS tn, count(*) FILTER (WHERE a = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE a = 1 AND p = 0) AS fn, count(*) FILTER (WHERE a = 1 AND p = 1) AS tp
  FROM h GROUP BY run_id, model
), m AS (
  SELECT run_id, model,
         CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision
  FROM c
)
SELECT run_id, model,
       round_even(accuracy * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS accuracy,
       round_even(recall * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS recall,
       round_even(precision * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS precision,
       round_even(CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END
                  * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS f1_score
FROM m
