-- Relapse rate (% to one place, half-even) and rows per cancer type.
SELECT Cancer_Type AS cancer_type,
       round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS relapse_rate,
       count(*) AS count
FROM patient_cohort WHERE Cancer_Type IS NOT NULL
GROUP BY Cancer_Type ORDER BY cancer_type
