-- Requests and rejects per client and week (from Monday, UTC), with the reason most rejected rows carry.
WITH clients AS (
  SELECT DISTINCT request_id, received_at, client_id FROM risk_requests
), checked AS (
  SELECT client_id, CAST(date_trunc('week', received_at AT TIME ZONE 'UTC') AS DATE) AS week_start, valid, reasons
  FROM (
{validate_requests}
  ) JOIN clients USING (request_id, received_at)
), totals AS (
  SELECT client_id, week_start, count(*) AS requests, count(*) FILTER (WHERE NOT valid) AS rejected
  FROM checked GROUP BY ALL
), pairs AS (
  SELECT client_id, week_start, unnest(reasons, recursive := true) FROM checked
), ranked AS (
  SELECT client_id, week_start, field, reason, row_number() OVER (
    PARTITION BY client_id, week_start
    ORDER BY count(*) DESC, list_position(['Age', 'Sex', 'Athleticity', 'BMI', 'Smoking_Alcohol_History',
      'Cancer_Type', 'Tumor_Stage', 'Tumor_Grade', 'Tumor_Size_cm', 'Lymph_Nodes_Involved', 'Metastasis',
      'Tumor_Type', 'Hormone_Receptor', 'Gene_Mutations', 'Surgery_Type', 'Chemotherapy', 'Radiation_Therapy',
      'Hormone_Therapy', 'Immunotherapy', 'Time_Since_Treatment_Months', 'Follow_Up_Visits',
      'Previous_Reoccurrence'], field), reason) AS place
  FROM pairs GROUP BY client_id, week_start, field, reason
)
SELECT t.client_id, t.week_start, requests, rejected, rejected / requests AS reject_rate,
       field AS top_field, reason AS top_reason
FROM totals t LEFT JOIN ranked r ON r.client_id = t.client_id AND r.week_start = t.week_start AND place = 1
