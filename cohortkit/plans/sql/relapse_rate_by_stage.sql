-- Relapse rate per tumour stage, labelled 'Stage N'.
SELECT stage, relapse_rate FROM (
  SELECT Tumor_Stage, 'Stage ' || CAST(Tumor_Stage AS VARCHAR) AS stage,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS relapse_rate
  FROM patient_cohort WHERE Tumor_Stage IS NOT NULL GROUP BY Tumor_Stage
) ORDER BY Tumor_Stage
