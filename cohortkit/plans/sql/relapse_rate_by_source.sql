-- Relapse rate and rows per source tag, real sources marked.
SELECT Data_Source AS data_source,
       Data_Source IN ('UCI_Breast_Ljubljana', 'WPBC', 'UCI_Thyroid_Recurrence') AS is_real,
       round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS relapse_rate,
       count(*) AS count
FROM patient_cohort WHERE Data_Source IS NOT NULL
GROUP BY Data_Source ORDER BY data_source
