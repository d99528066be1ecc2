-- Relapse rate per smoking level in the fixed level order; other values left out.
SELECT level, relapse_rate FROM (
  SELECT Smoking_Alcohol_History AS level,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS relapse_rate
  FROM patient_cohort WHERE Smoking_Alcohol_History IN ('None', 'Occasional', 'Frequent', 'Heavy')
  GROUP BY Smoking_Alcohol_History
) ORDER BY CASE level WHEN 'None' THEN 1 WHEN 'Occasional' THEN 2 WHEN 'Frequent' THEN 3 ELSE 4 END
