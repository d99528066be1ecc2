-- The radiotherapy column (only the misspelt header exists in these tables) as a flag.
SELECT intake_id, hx_radiothreapy AS radiotherapy_raw,
       CASE WHEN lower(regexp_replace(hx_radiothreapy, '^\s+|\s+$', '', 'g')) = 'yes' THEN 'Yes' ELSE 'No' END AS radiation
FROM thyroid_records
