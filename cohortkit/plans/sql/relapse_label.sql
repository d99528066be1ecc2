-- Features with a 0/1 label from the exact text 'Yes'.
SELECT record_id, Age, Sex, Athleticity, BMI, Smoking_Alcohol_History, Cancer_Type, Tumor_Stage,
       Tumor_Grade, Tumor_Size_cm, Lymph_Nodes_Involved, Metastasis, Tumor_Type, Hormone_Receptor,
       Gene_Mutations, Surgery_Type, Chemotherapy, Radiation_Therapy, Hormone_Therapy, Immunotherapy,
       Time_Since_Treatment_Months, Follow_Up_Visits, Previous_Reoccurrence,
       CAST(CASE WHEN Relapse = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM patient_cohort
