-- Means and category shares of the records each run scored, against the whole cohort.
WITH patients AS (
  SELECT DISTINCT ON (record_id) * FROM patient_cohort
), numbers AS (
  UNPIVOT (SELECT record_id, COLUMNS(['Age', 'BMI', 'Tumor_Stage', 'Tumor_Grade', 'Tumor_Size_cm',
    'Time_Since_Treatment_Months', 'Follow_Up_Visits'])::DOUBLE FROM patients)
  ON COLUMNS(* EXCLUDE record_id) INTO NAME feature VALUE x
), categories AS (
  UNPIVOT patients ON Sex, Athleticity, Smoking_Alcohol_History, Cancer_Type, Lymph_Nodes_Involved, Metastasis,
    Tumor_Type, Hormone_Receptor, Gene_Mutations, Surgery_Type, Chemotherapy, Radiation_Therapy, Hormone_Therapy,
    Immunotherapy, Previous_Reoccurrence INTO NAME feature VALUE level
), scored AS (
  SELECT DISTINCT run_id, record_id FROM holdout_scores SEMI JOIN patients USING (record_id)
), sizes AS (
  SELECT run_id, count(*) AS n FROM scored GROUP BY run_id
), whole AS (
  SELECT feature, 'mean' AS level, avg(x) AS cohort_value FROM numbers WHERE NOT isnan(x) GROUP BY feature
  UNION ALL
  SELECT feature, level, count(*) / (SELECT count(*) FROM patients) FROM categories GROUP BY feature, level
), of_run AS (
  SELECT run_id, feature, 'mean' AS level, avg(x) AS run_value
  FROM scored JOIN numbers USING (record_id) WHERE NOT isnan(x) GROUP BY run_id, feature
  UNION ALL
  SELECT run_id, feature, level, count(*) / any_value(n)
  FROM scored JOIN sizes USING (run_id) JOIN categories USING (record_id) GROUP BY run_id, feature, level
)
SELECT s.run_id, w.feature, w.level, coalesce(run_value, 0) AS run_value, cohort_value,
       coalesce(run_value, 0) - cohort_value AS shift
FROM sizes s CROSS JOIN whole w
LEFT JOIN of_run r ON r.run_id = s.run_id AND r.feature = w.feature AND r.level = w.level
