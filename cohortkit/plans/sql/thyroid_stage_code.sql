-- Roman-numeral stage to an integer stage, 2 for anything else.
SELECT intake_id, stage,
       CAST(CASE regexp_replace(stage, '^\s+|\s+$', '', 'g')
              WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IVA' THEN 4 WHEN 'IVB' THEN 4
              ELSE 2 END AS INTEGER) AS stage_code
FROM thyroid_records
