-- Flags from trimmed thyroid tokens; comparisons case-sensitive except radiotherapy.
SELECT intake_id,
       CASE WHEN regexp_replace(gender, '^\s+|\s+$', '', 'g') IN ('M', 'Male') THEN 'Male' ELSE 'Female' END AS sex,
       CASE WHEN regexp_replace(m_category, '^\s+|\s+$', '', 'g') = 'M1' THEN 'Yes' ELSE 'No' END AS metastasis,
       CASE WHEN regexp_replace(n_category, '^\s+|\s+$', '', 'g') = 'N0' THEN 'No' ELSE 'Yes' END AS lymph_nodes,
       CASE WHEN regexp_replace(recurred, '^\s+|\s+$', '', 'g') = 'Yes' THEN 'Yes' ELSE 'No' END AS relapse,
       CASE WHEN lower(regexp_replace(hx_radiothreapy, '^\s+|\s+$', '', 'g')) = 'yes' THEN 'Yes' ELSE 'No' END AS radiation
FROM thyroid_records
