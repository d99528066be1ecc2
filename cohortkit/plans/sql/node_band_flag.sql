-- 'Yes' when a two-part node band's trimmed lower bound is an integer above zero.
WITH parts AS (
  SELECT intake_id, inv_nodes, string_split(inv_nodes, '-') AS p FROM breast_bands
), bounds AS (
  SELECT intake_id, inv_nodes, len(p) AS n, regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS a FROM parts
)
SELECT intake_id, inv_nodes,
       CASE WHEN n = 2 AND regexp_full_match(a, '\+?[0-9]{1,18}') AND CAST(a AS BIGINT) > 0
            THEN 'Yes' ELSE 'No' END AS nodes_flag
FROM bounds
