-- One row of cohort figures and the latest run's winning model.
WITH s AS (
  SELECT count(*) AS total_records,
         count(*) FILTER (WHERE Relapse = 'Yes') AS relapse_count,
         count(DISTINCT Cancer_Type) AS cancer_types,
         avg(CASE WHEN Data_Source IN ('UCI_Breast_Ljubljana', 'WPBC', 'UCI_Thyroid_Recurrence') THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS r,
         avg(Age) AS a
  FROM patient_cohort
), w AS (
  SELECT model FROM model_evaluations
  WHERE run_id = (SELECT max(run_id) FROM model_evaluations)
  ORDER BY recall DESC, CASE model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2
                                   WHEN 'Gradient Boosting' THEN 3 WHEN 'XGBoost' THEN 4 ELSE 5 END, model
  LIMIT 1
)
SELECT total_records, relapse_count, total_records - relapse_count AS no_relapse_count, cancer_types,
       round_even(r * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS real_data_pct,
       round_even(a * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS avg_age,
       coalesce((SELECT model FROM w), 'Unknown') AS best_model
FROM s
