-- Holdout rows per run, model and score decile: row count, mean score and observed relapse share.
SELECT run_id, model, decile, rows, mean_score, observed_rate FROM (
  SELECT run_id, model, CAST(least(floor(score * 10), 9) AS INTEGER) AS decile, count(*) AS rows,
         avg(score) AS mean_score, avg(CASE WHEN label = 'Yes' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS observed_rate
  FROM holdout_scores WHERE fold IS NULL AND score IS NOT NULL
  GROUP BY run_id, model, CAST(least(floor(score * 10), 9) AS INTEGER)
) ORDER BY run_id, model, decile
