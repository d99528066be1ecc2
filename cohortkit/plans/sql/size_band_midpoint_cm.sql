-- Centimetre midpoint of millimetre 'lo-hi' size bands to one decimal; 2.5 otherwise.
WITH parts AS (
  SELECT intake_id, tumor_size, string_split(tumor_size, '-') AS p FROM breast_bands
), bounds AS (
  SELECT intake_id, tumor_size, len(p) AS n,
         regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS b
  FROM parts
)
SELECT intake_id, tumor_size,
       CASE WHEN n = 2 AND regexp_full_match(a, '\+?[0-9]{1,18}') AND regexp_full_match(b, '\+?[0-9]{1,18}')
            THEN round_even((CAST(a AS BIGINT) + CAST(b AS BIGINT)) / 2.0, 0)::DOUBLE / 10.0
            ELSE 2.5 END AS size_cm
FROM bounds
