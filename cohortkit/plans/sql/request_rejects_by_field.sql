-- Rejected rows and distinct requests per (field, reason).
WITH p AS (
  SELECT request_id, unnest(reasons, recursive := true) FROM (
{validate_requests}
  ) WHERE NOT valid
)
SELECT field, reason, count(*) AS rejected_rows, count(DISTINCT request_id) AS distinct_requests
FROM p GROUP BY field, reason
ORDER BY rejected_rows DESC, list_position(['Age', 'Sex', 'Athleticity', 'BMI', 'Smoking_Alcohol_History',
  'Cancer_Type', 'Tumor_Stage', 'Tumor_Grade', 'Tumor_Size_cm', 'Lymph_Nodes_Involved', 'Metastasis', 'Tumor_Type',
  'Hormone_Receptor', 'Gene_Mutations', 'Surgery_Type', 'Chemotherapy', 'Radiation_Therapy', 'Hormone_Therapy',
  'Immunotherapy', 'Time_Since_Treatment_Months', 'Follow_Up_Visits', 'Previous_Reoccurrence'], field), reason
