-- Stage and smoking relapse rates banded with the dashboard thresholds.
WITH stage AS (
  SELECT Tumor_Stage AS k, 'Stage ' || CAST(Tumor_Stage AS VARCHAR) AS segment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS relapse_rate
  FROM patient_cohort WHERE Tumor_Stage IS NOT NULL GROUP BY Tumor_Stage
), smoking AS (
  SELECT CASE Smoking_Alcohol_History WHEN 'None' THEN 1 WHEN 'Occasional' THEN 2 WHEN 'Frequent' THEN 3 ELSE 4 END AS k,
         Smoking_Alcohol_History AS segment,
         round_even(avg(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END) * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS relapse_rate
  FROM patient_cohort WHERE Smoking_Alcohol_History IN ('None', 'Occasional', 'Frequent', 'Heavy')
  GROUP BY Smoking_Alcohol_History
)
SELECT chart, segment, relapse_rate, band FROM (
  SELECT 0 AS c, k, 'stage' AS chart, segment, relapse_rate,
         CASE WHEN relapse_rate > 50 THEN 'high' WHEN relapse_rate > 35 THEN 'elevated' ELSE 'normal' END AS band
  FROM stage
  UNION ALL
  SELECT 1, k, 'smoking', segment, relapse_rate,
         CASE WHEN relapse_rate > 45 THEN 'high' WHEN relapse_rate > 35 THEN 'elevated' ELSE 'normal' END
  FROM smoking
) ORDER BY c, k
