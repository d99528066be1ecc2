-- Product-limit estimate of the relapse-free share per grade; rows are at risk up to their own time.
WITH r AS (
  SELECT CASE WHEN worst_radius > 20 AND NOT isnan(worst_radius) THEN 3
              WHEN worst_radius > 15 AND NOT isnan(worst_radius) THEN 2 ELSE 1 END AS grade,
         time AS months, coalesce(trim(outcome) = 'R', false) AS relapse
  FROM cell_measures WHERE time IS NOT NULL
), t AS (
  SELECT grade, months, count(*) AS ends, count(*) FILTER (WHERE relapse) AS relapsed FROM r GROUP BY grade, months
), a AS (
  SELECT *, sum(ends) OVER (PARTITION BY grade ORDER BY months DESC) AS at_risk FROM t
)
SELECT grade, months, at_risk, relapsed,
       product(1 - relapsed / at_risk) OVER (PARTITION BY grade ORDER BY months) AS relapse_free
FROM a
