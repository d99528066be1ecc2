-- Right-closed ten-year age buckets.
SELECT record_id, Age,
       CASE WHEN Age > 20 AND Age <= 30 THEN '20-29' WHEN Age > 30 AND Age <= 40 THEN '30-39'
            WHEN Age > 40 AND Age <= 50 THEN '40-49' WHEN Age > 50 AND Age <= 60 THEN '50-59'
            WHEN Age > 60 AND Age <= 70 THEN '60-69' WHEN Age > 70 AND Age <= 80 THEN '70-79'
            WHEN Age > 80 AND Age <= 90 THEN '80-89' END AS age_group
FROM patient_cohort
