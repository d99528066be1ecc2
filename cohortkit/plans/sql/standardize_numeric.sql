-- Numeric features centred and scaled by mean and population sd (sd 0 divides by 1).
WITH s AS (SELECT avg(Age::DOUBLE) AS m_Age, stddev_pop(Age::DOUBLE) AS s_Age, avg(BMI::DOUBLE) AS m_BMI, stddev_pop(BMI::DOUBLE) AS s_BMI, avg(Tumor_Stage::DOUBLE) AS m_Tumor_Stage, stddev_pop(Tumor_Stage::DOUBLE) AS s_Tumor_Stage, avg(Tumor_Grade::DOUBLE) AS m_Tumor_Grade, stddev_pop(Tumor_Grade::DOUBLE) AS s_Tumor_Grade, avg(Tumor_Size_cm::DOUBLE) AS m_Tumor_Size_cm, stddev_pop(Tumor_Size_cm::DOUBLE) AS s_Tumor_Size_cm, avg(Time_Since_Treatment_Months::DOUBLE) AS m_Time_Since_Treatment_Months, stddev_pop(Time_Since_Treatment_Months::DOUBLE) AS s_Time_Since_Treatment_Months, avg(Follow_Up_Visits::DOUBLE) AS m_Follow_Up_Visits, stddev_pop(Follow_Up_Visits::DOUBLE) AS s_Follow_Up_Visits FROM patient_cohort)
SELECT record_id,
       (Age::DOUBLE - m_Age) / CASE WHEN s_Age = 0 THEN 1.0 ELSE s_Age END AS Age_z,
       (BMI::DOUBLE - m_BMI) / CASE WHEN s_BMI = 0 THEN 1.0 ELSE s_BMI END AS BMI_z,
       (Tumor_Stage::DOUBLE - m_Tumor_Stage) / CASE WHEN s_Tumor_Stage = 0 THEN 1.0 ELSE s_Tumor_Stage END AS Tumor_Stage_z,
       (Tumor_Grade::DOUBLE - m_Tumor_Grade) / CASE WHEN s_Tumor_Grade = 0 THEN 1.0 ELSE s_Tumor_Grade END AS Tumor_Grade_z,
       (Tumor_Size_cm::DOUBLE - m_Tumor_Size_cm) / CASE WHEN s_Tumor_Size_cm = 0 THEN 1.0 ELSE s_Tumor_Size_cm END AS Tumor_Size_cm_z,
       (Time_Since_Treatment_Months::DOUBLE - m_Time_Since_Treatment_Months) / CASE WHEN s_Time_Since_Treatment_Months = 0 THEN 1.0 ELSE s_Time_Since_Treatment_Months END AS Time_Since_Treatment_Months_z,
       (Follow_Up_Visits::DOUBLE - m_Follow_Up_Visits) / CASE WHEN s_Follow_Up_Visits = 0 THEN 1.0 ELSE s_Follow_Up_Visits END AS Follow_Up_Visits_z
FROM patient_cohort, s
