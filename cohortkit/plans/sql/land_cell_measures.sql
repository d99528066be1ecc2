-- The cell-measurement source landed with NaN as NULL.
SELECT id,
       outcome,
       time,
       CASE WHEN isnan(mean_radius) THEN NULL ELSE mean_radius END AS mean_radius,
       CASE WHEN isnan(mean_texture) THEN NULL ELSE mean_texture END AS mean_texture,
       CASE WHEN isnan(mean_perimeter) THEN NULL ELSE mean_perimeter END AS mean_perimeter,
       CASE WHEN isnan(mean_area) THEN NULL ELSE mean_area END AS mean_area,
       CASE WHEN isnan(mean_smoothness) THEN NULL ELSE mean_smoothness END AS mean_smoothness,
       CASE WHEN isnan(mean_compactness) THEN NULL ELSE mean_compactness END AS mean_compactness,
       CASE WHEN isnan(mean_concavity) THEN NULL ELSE mean_concavity END AS mean_concavity,
       CASE WHEN isnan(mean_concave_points) THEN NULL ELSE mean_concave_points END AS mean_concave_points,
       CASE WHEN isnan(mean_symmetry) THEN NULL ELSE mean_symmetry END AS mean_symmetry,
       CASE WHEN isnan(mean_fractal_dim) THEN NULL ELSE mean_fractal_dim END AS mean_fractal_dim,
       CASE WHEN isnan(se_radius) THEN NULL ELSE se_radius END AS se_radius,
       CASE WHEN isnan(se_texture) THEN NULL ELSE se_texture END AS se_texture,
       CASE WHEN isnan(se_perimeter) THEN NULL ELSE se_perimeter END AS se_perimeter,
       CASE WHEN isnan(se_area) THEN NULL ELSE se_area END AS se_area,
       CASE WHEN isnan(se_smoothness) THEN NULL ELSE se_smoothness END AS se_smoothness,
       CASE WHEN isnan(se_compactness) THEN NULL ELSE se_compactness END AS se_compactness,
       CASE WHEN isnan(se_concavity) THEN NULL ELSE se_concavity END AS se_concavity,
       CASE WHEN isnan(se_concave_points) THEN NULL ELSE se_concave_points END AS se_concave_points,
       CASE WHEN isnan(se_symmetry) THEN NULL ELSE se_symmetry END AS se_symmetry,
       CASE WHEN isnan(se_fractal_dim) THEN NULL ELSE se_fractal_dim END AS se_fractal_dim,
       CASE WHEN isnan(worst_radius) THEN NULL ELSE worst_radius END AS worst_radius,
       CASE WHEN isnan(worst_texture) THEN NULL ELSE worst_texture END AS worst_texture,
       CASE WHEN isnan(worst_perimeter) THEN NULL ELSE worst_perimeter END AS worst_perimeter,
       CASE WHEN isnan(worst_area) THEN NULL ELSE worst_area END AS worst_area,
       CASE WHEN isnan(worst_smoothness) THEN NULL ELSE worst_smoothness END AS worst_smoothness,
       CASE WHEN isnan(worst_compactness) THEN NULL ELSE worst_compactness END AS worst_compactness,
       CASE WHEN isnan(worst_concavity) THEN NULL ELSE worst_concavity END AS worst_concavity,
       CASE WHEN isnan(worst_concave_points) THEN NULL ELSE worst_concave_points END AS worst_concave_points,
       CASE WHEN isnan(worst_symmetry) THEN NULL ELSE worst_symmetry END AS worst_symmetry,
       CASE WHEN isnan(worst_fractal_dim) THEN NULL ELSE worst_fractal_dim END AS worst_fractal_dim,
       CASE WHEN isnan(tumor_size) THEN NULL ELSE tumor_size END AS tumor_size,
       CASE WHEN isnan(lymph_node_status) THEN NULL ELSE lymph_node_status END AS lymph_node_status
FROM cell_measures
