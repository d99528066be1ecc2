-- Missing categorical values filled with the most frequent value; ties to the smallest.
WITH m_Smoking_Alcohol_History AS (SELECT Smoking_Alcohol_History AS v FROM patient_cohort WHERE Smoking_Alcohol_History IS NOT NULL GROUP BY Smoking_Alcohol_History ORDER BY count(*) DESC, Smoking_Alcohol_History LIMIT 1),
m_Gene_Mutations AS (SELECT Gene_Mutations AS v FROM patient_cohort WHERE Gene_Mutations IS NOT NULL GROUP BY Gene_Mutations ORDER BY count(*) DESC, Gene_Mutations LIMIT 1),
m_Surgery_Type AS (SELECT Surgery_Type AS v FROM patient_cohort WHERE Surgery_Type IS NOT NULL GROUP BY Surgery_Type ORDER BY count(*) DESC, Surgery_Type LIMIT 1)
SELECT record_id,
       coalesce(Smoking_Alcohol_History, (SELECT v FROM m_Smoking_Alcohol_History)) AS Smoking_Alcohol_History,
       coalesce(Gene_Mutations, (SELECT v FROM m_Gene_Mutations)) AS Gene_Mutations,
       coalesce(Surgery_Type, (SELECT v FROM m_Surgery_Type)) AS Surgery_Type
FROM patient_cohort
