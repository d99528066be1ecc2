-- Missing or NaN measurements filled with the column's exact median over non-missing values.
WITH c AS (
  SELECT id, CASE WHEN isnan(time::DOUBLE) THEN NULL ELSE time::DOUBLE END AS time,
         CASE WHEN isnan(tumor_size) THEN NULL ELSE tumor_size END AS tumor_size,
         CASE WHEN isnan(lymph_node_status) THEN NULL ELSE lymph_node_status END AS lymph_node_status
  FROM cell_measures
), m AS (SELECT median(time) AS t, median(tumor_size) AS s, median(lymph_node_status) AS l FROM c)
SELECT id, coalesce(time, m.t) AS time, coalesce(tumor_size, m.s) AS tumor_size,
       coalesce(lymph_node_status, m.l) AS lymph_node_status
FROM c, m
