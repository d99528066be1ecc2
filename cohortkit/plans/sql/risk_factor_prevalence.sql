-- Per cancer type and rule: firing rows, share of the type's rows and relapse rate among them.
WITH f AS (
  SELECT Cancer_Type, CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END AS label,
         coalesce(Tumor_Stage >= 3, false) AS stage,
         coalesce(Lymph_Nodes_Involved = 'Yes', false) AS lymph,
         coalesce(Metastasis = 'Yes', false) AS metastasis,
         coalesce(Smoking_Alcohol_History IN ('Frequent', 'Heavy'), false) AS smoking,
         coalesce(Tumor_Size_cm > 5 AND NOT isnan(Tumor_Size_cm), false) AS size,
         coalesce(Previous_Reoccurrence = 'Yes', false) AS previous,
         coalesce(Tumor_Grade = 3, false) AS grade,
         coalesce(BMI > 35 AND NOT isnan(BMI), false) AS bmi
  FROM patient_cohort WHERE Cancer_Type IS NOT NULL
), t AS (SELECT Cancer_Type, count(*) AS n FROM f GROUP BY Cancer_Type),
u AS (
  SELECT Cancer_Type, 0 AS pos, 'stage' AS factor, label FROM f WHERE stage
  UNION ALL SELECT Cancer_Type, 1, 'lymph', label FROM f WHERE lymph
  UNION ALL SELECT Cancer_Type, 2, 'metastasis', label FROM f WHERE metastasis
  UNION ALL SELECT Cancer_Type, 3, 'smoking', label FROM f WHERE smoking
  UNION ALL SELECT Cancer_Type, 4, 'size', label FROM f WHERE size
  UNION ALL SELECT Cancer_Type, 5, 'previous', label FROM f WHERE previous
  UNION ALL SELECT Cancer_Type, 6, 'grade', label FROM f WHERE grade
  UNION ALL SELECT Cancer_Type, 7, 'bmi', label FROM f WHERE bmi
)
SELECT cancer_type, factor, rows, share, relapse_rate FROM (
  SELECT u.Cancer_Type AS cancer_type, pos, factor, count(*) AS rows,
         round_even(count(*) / t.n * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS share,
         round_even(avg(label) * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS relapse_rate
  FROM u JOIN t USING (Cancer_Type)
  GROUP BY u.Cancer_Type, pos, factor, t.n
) ORDER BY cancer_type, pos
