-- Malignancy degree clamped to 1..3, NULL kept.
SELECT intake_id, deg_malig,
       CAST(CASE WHEN deg_malig < 1 THEN 1 WHEN deg_malig > 3 THEN 3 ELSE deg_malig END AS INTEGER) AS grade
FROM breast_bands
