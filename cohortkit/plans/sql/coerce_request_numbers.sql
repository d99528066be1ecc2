-- Numeric request fields: finite ASCII decimals after trimming; integers truncated toward zero.
SELECT request_id, received_at,
       TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Age, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Age, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS Age,
       (CASE WHEN regexp_full_match(regexp_replace(BMI, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(BMI, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(BMI, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS BMI,
       TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Tumor_Stage, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Tumor_Stage, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Tumor_Stage, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS Tumor_Stage,
       TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Tumor_Grade, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Tumor_Grade, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Tumor_Grade, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS Tumor_Grade,
       (CASE WHEN regexp_full_match(regexp_replace(Tumor_Size_cm, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Tumor_Size_cm, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Tumor_Size_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS Tumor_Size_cm,
       TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Time_Since_Treatment_Months, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Time_Since_Treatment_Months, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Time_Since_Treatment_Months, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS Time_Since_Treatment_Months,
       TRY_CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(Follow_Up_Visits, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Follow_Up_Visits, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(Follow_Up_Visits, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS Follow_Up_Visits
FROM risk_requests
