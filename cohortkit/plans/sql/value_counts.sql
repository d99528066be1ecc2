-- Rows per value of Cancer_Type, Data_Source and Relapse, largest first.
SELECT column_name, value, count FROM (
  SELECT pos, column_name, value, count(*) AS count FROM (
    SELECT 1 AS pos, 'Cancer_Type' AS column_name, Cancer_Type AS value FROM patient_cohort
    UNION ALL SELECT 2, 'Data_Source', Data_Source FROM patient_cohort
    UNION ALL SELECT 3, 'Relapse', Relapse FROM patient_cohort
  ) WHERE value IS NOT NULL
  GROUP BY pos, column_name, value
) ORDER BY pos, count DESC, value
