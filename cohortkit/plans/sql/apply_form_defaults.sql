-- NULL request fields completed with the form defaults, as text.
SELECT request_id, received_at,
       coalesce(Age, '50') AS Age,
       coalesce(Sex, 'Female') AS Sex,
       coalesce(Athleticity, 'Medium') AS Athleticity,
       coalesce(BMI, '25.0') AS BMI,
       coalesce(Smoking_Alcohol_History, 'None') AS Smoking_Alcohol_History,
       coalesce(Cancer_Type, 'Breast') AS Cancer_Type,
       coalesce(Tumor_Stage, '2') AS Tumor_Stage,
       coalesce(Tumor_Grade, '1') AS Tumor_Grade,
       coalesce(Tumor_Size_cm, '2.5') AS Tumor_Size_cm,
       coalesce(Lymph_Nodes_Involved, 'No') AS Lymph_Nodes_Involved,
       coalesce(Metastasis, 'No') AS Metastasis,
       coalesce(Tumor_Type, 'Malignant') AS Tumor_Type,
       coalesce(Hormone_Receptor, 'Not Applicable') AS Hormone_Receptor,
       coalesce(Gene_Mutations, 'None') AS Gene_Mutations,
       coalesce(Surgery_Type, 'None') AS Surgery_Type,
       coalesce(Chemotherapy, 'No') AS Chemotherapy,
       coalesce(Radiation_Therapy, 'No') AS Radiation_Therapy,
       coalesce(Hormone_Therapy, 'No') AS Hormone_Therapy,
       coalesce(Immunotherapy, 'No') AS Immunotherapy,
       coalesce(Time_Since_Treatment_Months, '12') AS Time_Since_Treatment_Months,
       coalesce(Follow_Up_Visits, '3') AS Follow_Up_Visits,
       coalesce(Previous_Reoccurrence, 'No') AS Previous_Reoccurrence
FROM risk_requests
