-- Relapse rate with and without each therapy; an empty arm is NULL.
SELECT treatment, with_treatment, without_treatment FROM (
  SELECT 0 AS pos, 'Chemotherapy' AS treatment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) FILTER (WHERE Chemotherapy = 'Yes') * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS with_treatment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) FILTER (WHERE Chemotherapy = 'No') * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS without_treatment
  FROM patient_cohort
  UNION ALL
  SELECT 1 AS pos, 'Radiation Therapy' AS treatment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) FILTER (WHERE Radiation_Therapy = 'Yes') * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS with_treatment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) FILTER (WHERE Radiation_Therapy = 'No') * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS without_treatment
  FROM patient_cohort
  UNION ALL
  SELECT 2 AS pos, 'Hormone Therapy' AS treatment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) FILTER (WHERE Hormone_Therapy = 'Yes') * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS with_treatment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) FILTER (WHERE Hormone_Therapy = 'No') * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS without_treatment
  FROM patient_cohort
  UNION ALL
  SELECT 3 AS pos, 'Immunotherapy' AS treatment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) FILTER (WHERE Immunotherapy = 'Yes') * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS with_treatment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) FILTER (WHERE Immunotherapy = 'No') * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS without_treatment
  FROM patient_cohort
) ORDER BY pos
