-- Cohort records of the same cancer type, stage and age group as each valid request, and how many relapsed.
WITH records AS (
  SELECT DISTINCT c.record_id, Cancer_Type, Tumor_Stage, age_group, Relapse
  FROM patient_cohort c JOIN (
{age_group_bucket}
  ) a USING (record_id)
), grouped AS (
  SELECT Cancer_Type, Tumor_Stage, age_group, count(*) AS comparable, count(*) FILTER (WHERE Relapse = 'Yes') AS relapsed
  FROM records WHERE age_group IS NOT NULL GROUP BY ALL
), wanted AS (
  SELECT *, CASE WHEN Age > 20 AND Age <= 90 THEN (Age - 1) // 10 * 10 || '-' || (Age - 1) // 10 * 10 + 9 END AS age_group
  FROM (
{validate_requests}
  ) WHERE valid
)
SELECT request_id, received_at, coalesce(comparable, 0) AS comparable, coalesce(relapsed, 0) AS relapsed,
       100.0::DOUBLE * relapsed / comparable AS relapse_rate
FROM wanted LEFT JOIN grouped USING (Cancer_Type, Tumor_Stage, age_group)
