-- Typed request fields with the (field, reason) list of every failed check; valid when empty.
WITH t AS (
  SELECT *,
         TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Age, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Age, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS t_Age,
         TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Tumor_Stage, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Tumor_Stage, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Tumor_Stage, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS t_Tumor_Stage,
         TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Tumor_Grade, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Tumor_Grade, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Tumor_Grade, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS t_Tumor_Grade,
         TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Time_Since_Treatment_Months, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Time_Since_Treatment_Months, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Time_Since_Treatment_Months, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS t_Time_Since_Treatment_Months,
         TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Follow_Up_Visits, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Follow_Up_Visits, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Follow_Up_Visits, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS t_Follow_Up_Visits,
         (CASE WHEN regexp_full_match(regexp_replace(BMI, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(BMI, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(BMI, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS t_BMI,
         (CASE WHEN regexp_full_match(regexp_replace(Tumor_Size_cm, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Tumor_Size_cm, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Tumor_Size_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS t_Tumor_Size_cm
  FROM risk_requests
), v AS (
  SELECT *, list_filter([
    CASE WHEN (CASE WHEN Age IS NULL THEN 'missing' WHEN t_Age IS NULL THEN 'not_a_number' WHEN t_Age < 18 OR t_Age > 100 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'Age', 'reason': (CASE WHEN Age IS NULL THEN 'missing' WHEN t_Age IS NULL THEN 'not_a_number' WHEN t_Age < 18 OR t_Age > 100 THEN 'out_of_range' END)} END,
    CASE WHEN (CASE WHEN Sex IS NULL THEN 'missing' WHEN Sex NOT IN ('Male', 'Female') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Sex', 'reason': (CASE WHEN Sex IS NULL THEN 'missing' WHEN Sex NOT IN ('Male', 'Female') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Athleticity IS NULL THEN 'missing' WHEN Athleticity NOT IN ('Low', 'Medium', 'High') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Athleticity', 'reason': (CASE WHEN Athleticity IS NULL THEN 'missing' WHEN Athleticity NOT IN ('Low', 'Medium', 'High') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN BMI IS NULL THEN 'missing' WHEN t_BMI IS NULL THEN 'not_a_number' WHEN t_BMI < 10 OR t_BMI > 60 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'BMI', 'reason': (CASE WHEN BMI IS NULL THEN 'missing' WHEN t_BMI IS NULL THEN 'not_a_number' WHEN t_BMI < 10 OR t_BMI > 60 THEN 'out_of_range' END)} END,
    CASE WHEN (CASE WHEN Smoking_Alcohol_History IS NULL THEN 'missing' WHEN Smoking_Alcohol_History NOT IN ('None', 'Occasional', 'Frequent', 'Heavy') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Smoking_Alcohol_History', 'reason': (CASE WHEN Smoking_Alcohol_History IS NULL THEN 'missing' WHEN Smoking_Alcohol_History NOT IN ('None', 'Occasional', 'Frequent', 'Heavy') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Cancer_Type IS NULL THEN 'missing' WHEN Cancer_Type NOT IN ('Breast', 'Lung', 'Colon', 'Prostate', 'Liver', 'Mouth', 'Thyroid') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Cancer_Type', 'reason': (CASE WHEN Cancer_Type IS NULL THEN 'missing' WHEN Cancer_Type NOT IN ('Breast', 'Lung', 'Colon', 'Prostate', 'Liver', 'Mouth', 'Thyroid') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Tumor_Stage IS NULL THEN 'missing' WHEN t_Tumor_Stage IS NULL THEN 'not_a_number' WHEN t_Tumor_Stage < 1 OR t_Tumor_Stage > 4 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'Tumor_Stage', 'reason': (CASE WHEN Tumor_Stage IS NULL THEN 'missing' WHEN t_Tumor_Stage IS NULL THEN 'not_a_number' WHEN t_Tumor_Stage < 1 OR t_Tumor_Stage > 4 THEN 'out_of_range' END)} END,
    CASE WHEN (CASE WHEN Tumor_Grade IS NULL THEN 'missing' WHEN t_Tumor_Grade IS NULL THEN 'not_a_number' WHEN t_Tumor_Grade < 1 OR t_Tumor_Grade > 3 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'Tumor_Grade', 'reason': (CASE WHEN Tumor_Grade IS NULL THEN 'missing' WHEN t_Tumor_Grade IS NULL THEN 'not_a_number' WHEN t_Tumor_Grade < 1 OR t_Tumor_Grade > 3 THEN 'out_of_range' END)} END,
    CASE WHEN (CASE WHEN Tumor_Size_cm IS NULL THEN 'missing' WHEN t_Tumor_Size_cm IS NULL THEN 'not_a_number' WHEN t_Tumor_Size_cm < 0.1 OR t_Tumor_Size_cm > 30 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'Tumor_Size_cm', 'reason': (CASE WHEN Tumor_Size_cm IS NULL THEN 'missing' WHEN t_Tumor_Size_cm IS NULL THEN 'not_a_number' WHEN t_Tumor_Size_cm < 0.1 OR t_Tumor_Size_cm > 30 THEN 'out_of_range' END)} END,
    CASE WHEN (CASE WHEN Lymph_Nodes_Involved IS NULL THEN 'missing' WHEN Lymph_Nodes_Involved NOT IN ('Yes', 'No') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Lymph_Nodes_Involved', 'reason': (CASE WHEN Lymph_Nodes_Involved IS NULL THEN 'missing' WHEN Lymph_Nodes_Involved NOT IN ('Yes', 'No') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Metastasis IS NULL THEN 'missing' WHEN Metastasis NOT IN ('Yes', 'No') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Metastasis', 'reason': (CASE WHEN Metastasis IS NULL THEN 'missing' WHEN Metastasis NOT IN ('Yes', 'No') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Tumor_Type IS NULL THEN 'missing' WHEN Tumor_Type NOT IN ('Malignant', 'Benign') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Tumor_Type', 'reason': (CASE WHEN Tumor_Type IS NULL THEN 'missing' WHEN Tumor_Type NOT IN ('Malignant', 'Benign') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Hormone_Receptor IS NULL THEN 'missing' WHEN Hormone_Receptor NOT IN ('Positive', 'Negative', 'Not Applicable') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Hormone_Receptor', 'reason': (CASE WHEN Hormone_Receptor IS NULL THEN 'missing' WHEN Hormone_Receptor NOT IN ('Positive', 'Negative', 'Not Applicable') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Gene_Mutations IS NULL THEN 'missing' WHEN Gene_Mutations NOT IN ('None', 'TP53', 'BRCA1/2', 'Other') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Gene_Mutations', 'reason': (CASE WHEN Gene_Mutations IS NULL THEN 'missing' WHEN Gene_Mutations NOT IN ('None', 'TP53', 'BRCA1/2', 'Other') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Surgery_Type IS NULL THEN 'missing' END) IS NOT NULL THEN {'field': 'Surgery_Type', 'reason': (CASE WHEN Surgery_Type IS NULL THEN 'missing' END)} END,
    CASE WHEN (CASE WHEN Chemotherapy IS NULL THEN 'missing' WHEN Chemotherapy NOT IN ('Yes', 'No') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Chemotherapy', 'reason': (CASE WHEN Chemotherapy IS NULL THEN 'missing' WHEN Chemotherapy NOT IN ('Yes', 'No') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Radiation_Therapy IS NULL THEN 'missing' WHEN Radiation_Therapy NOT IN ('Yes', 'No') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Radiation_Therapy', 'reason': (CASE WHEN Radiation_Therapy IS NULL THEN 'missing' WHEN Radiation_Therapy NOT IN ('Yes', 'No') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Hormone_Therapy IS NULL THEN 'missing' WHEN Hormone_Therapy NOT IN ('Yes', 'No') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Hormone_Therapy', 'reason': (CASE WHEN Hormone_Therapy IS NULL THEN 'missing' WHEN Hormone_Therapy NOT IN ('Yes', 'No') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Immunotherapy IS NULL THEN 'missing' WHEN Immunotherapy NOT IN ('Yes', 'No') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Immunotherapy', 'reason': (CASE WHEN Immunotherapy IS NULL THEN 'missing' WHEN Immunotherapy NOT IN ('Yes', 'No') THEN 'not_allowed' END)} END,
    CASE WHEN (CASE WHEN Time_Since_Treatment_Months IS NULL THEN 'missing' WHEN t_Time_Since_Treatment_Months IS NULL THEN 'not_a_number' WHEN t_Time_Since_Treatment_Months < 0 OR t_Time_Since_Treatment_Months > 240 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'Time_Since_Treatment_Months', 'reason': (CASE WHEN Time_Since_Treatment_Months IS NULL THEN 'missing' WHEN t_Time_Since_Treatment_Months IS NULL THEN 'not_a_number' WHEN t_Time_Since_Treatment_Months < 0 OR t_Time_Since_Treatment_Months > 240 THEN 'out_of_range' END)} END,
    CASE WHEN (CASE WHEN Follow_Up_Visits IS NULL THEN 'missing' WHEN t_Follow_Up_Visits IS NULL THEN 'not_a_number' WHEN t_Follow_Up_Visits < 0 OR t_Follow_Up_Visits > 100 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'Follow_Up_Visits', 'reason': (CASE WHEN Follow_Up_Visits IS NULL THEN 'missing' WHEN t_Follow_Up_Visits IS NULL THEN 'not_a_number' WHEN t_Follow_Up_Visits < 0 OR t_Follow_Up_Visits > 100 THEN 'out_of_range' END)} END,
    CASE WHEN (CASE WHEN Previous_Reoccurrence IS NULL THEN 'missing' WHEN Previous_Reoccurrence NOT IN ('Yes', 'No') THEN 'not_allowed' END) IS NOT NULL THEN {'field': 'Previous_Reoccurrence', 'reason': (CASE WHEN Previous_Reoccurrence IS NULL THEN 'missing' WHEN Previous_Reoccurrence NOT IN ('Yes', 'No') THEN 'not_allowed' END)} END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM t
)
SELECT request_id, received_at, t_Age AS Age, Sex, Athleticity, t_BMI AS BMI, Smoking_Alcohol_History, Cancer_Type, t_Tumor_Stage AS Tumor_Stage, t_Tumor_Grade AS Tumor_Grade, t_Tumor_Size_cm AS Tumor_Size_cm, Lymph_Nodes_Involved, Metastasis, Tumor_Type, Hormone_Receptor, Gene_Mutations, Surgery_Type, Chemotherapy, Radiation_Therapy, Hormone_Therapy, Immunotherapy, t_Time_Since_Treatment_Months AS Time_Since_Treatment_Months, t_Follow_Up_Visits AS Follow_Up_Visits, Previous_Reoccurrence, len(reasons) = 0 AS valid, reasons
FROM v
