-- The banded source landed with the exact token '?' as NULL in string columns.
SELECT intake_id, nullif(class, '?') AS class, nullif(age, '?') AS age, nullif(menopause, '?') AS menopause,
       nullif(tumor_size, '?') AS tumor_size, nullif(inv_nodes, '?') AS inv_nodes, nullif(node_caps, '?') AS node_caps,
       deg_malig, nullif(breast, '?') AS breast, nullif(breast_quad, '?') AS breast_quad, nullif(irradiat, '?') AS irradiat
FROM breast_bands
