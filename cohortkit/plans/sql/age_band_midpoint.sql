-- Integer midpoint of 'lo-hi' age bands; 50 when the band does not parse.
WITH parts AS (
  SELECT intake_id, age, string_split(age, '-') AS p FROM breast_bands
), bounds AS (
  SELECT intake_id, age, len(p) AS n,
         regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS b
  FROM parts
)
SELECT intake_id, age,
       CAST(CASE WHEN n = 2 AND regexp_full_match(a, '\+?[0-9]{1,18}') AND regexp_full_match(b, '\+?[0-9]{1,18}')
                 THEN (CAST(a AS BIGINT) + CAST(b AS BIGINT)) // 2 ELSE 50 END AS INTEGER) AS age_midpoint
FROM bounds
