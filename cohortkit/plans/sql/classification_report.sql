-- Per-class precision, recall, F1 and support; accuracy; macro and weighted means (unrounded).
WITH h AS (
  SELECT run_id, model, CASE WHEN label = 'Yes' THEN 1 ELSE 0 END AS a, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS p
  FROM holdout_scores WHERE fold IS NULL
), c AS (
  SELECT run_id, model,
         count(*) FILTER (WHERE a = 0 AND p = 0) AS tn, count(*) FILTER (WHERE a = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE a = 1 AND p = 0) AS fn, count(*) FILTER (WHERE a = 1 AND p = 1) AS tp
  FROM h GROUP BY run_id, model
), k AS (
  SELECT run_id, model, tn + fp + fn + tp AS n, tp + fn AS s1, tn + fp AS s0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS acc
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2.0 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2.0 * p0 * r0 / (p0 + r0) END AS f0
  FROM k
)
SELECT run_id, model, 'No' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT run_id, model, 'Yes', p1, r1, f1, s1 FROM f
UNION ALL SELECT run_id, model, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT run_id, model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run_id, model, 'weighted avg',
                 CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
