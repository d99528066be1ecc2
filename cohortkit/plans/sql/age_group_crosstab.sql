-- Outcome counts per right-closed ten-year age bucket, all seven buckets.
SELECT b.age_group,
       (SELECT count(*) FROM patient_cohort p WHERE p.Age > b.lo AND p.Age <= b.lo + 10 AND p.Relapse = 'No') AS no_relapse,
       (SELECT count(*) FROM patient_cohort p WHERE p.Age > b.lo AND p.Age <= b.lo + 10 AND p.Relapse = 'Yes') AS relapse
FROM (VALUES (0, '20-29', 20), (1, '30-39', 30), (2, '40-49', 40), (3, '50-59', 50),
             (4, '60-69', 60), (5, '70-79', 70), (6, '80-89', 80)) AS b(pos, age_group, lo)
ORDER BY b.pos
