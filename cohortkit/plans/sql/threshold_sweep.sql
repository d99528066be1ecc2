-- Recall, precision and share flagged of holdout rows scored above each threshold.
SELECT run_id, model, threshold,
       coalesce(count(*) FILTER (WHERE flagged AND label = 'Yes') / nullif(count(*) FILTER (WHERE label = 'Yes'), 0), 0.0) AS recall,
       coalesce(count(*) FILTER (WHERE flagged AND label = 'Yes') / nullif(count(*) FILTER (WHERE flagged), 0), 0.0) AS precision,
       count(*) FILTER (WHERE flagged) / count(*) AS flagged_share
FROM (
  SELECT *, score > threshold AND NOT isnan(score) AS flagged
  FROM holdout_scores, (SELECT unnest(range(1, 20)) / 20 AS threshold)
  WHERE fold IS NULL
)
GROUP BY run_id, model, threshold
ORDER BY run_id, model, threshold
