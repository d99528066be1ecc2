-- Grade from worst radius with strict thresholds; node flag from the node count.
SELECT id, worst_radius, lymph_node_status,
       CAST(CASE WHEN worst_radius > 20 AND NOT isnan(worst_radius) THEN 3
                 WHEN worst_radius > 15 AND NOT isnan(worst_radius) THEN 2 ELSE 1 END AS INTEGER) AS grade,
       CASE WHEN lymph_node_status > 0 AND NOT isnan(lymph_node_status) THEN 'Yes' ELSE 'No' END AS nodes_flag
FROM cell_measures
