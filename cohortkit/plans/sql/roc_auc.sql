-- Exact holdout ROC AUC: share of positive-negative pairs ranked right, ties half; 0 without both classes.
WITH h AS (
  SELECT run_id, model, score, CASE WHEN label = 'Yes' THEN 1 ELSE 0 END AS a
  FROM holdout_scores WHERE fold IS NULL AND score IS NOT NULL
), s AS (
  SELECT run_id, model, score, sum(a) AS pos, sum(1 - a) AS neg FROM h GROUP BY run_id, model, score
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, model ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
)
SELECT run_id, model,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN 0.0
            ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
FROM c GROUP BY run_id, model
