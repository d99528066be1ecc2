-- Rows, columns and label counts of each raw source; only thyroid_records has a label column.
SELECT 'breast_bands' AS source, (SELECT count(*) FROM breast_bands) AS rows, 11 AS columns,
       NULL::VARCHAR AS label_column, [] AS label_counts
UNION ALL
SELECT 'cell_measures', (SELECT count(*) FROM cell_measures), 35, NULL, []
UNION ALL
SELECT 'thyroid_records', (SELECT count(*) FROM thyroid_records), 18, 'recurred',
       (SELECT list({'value': recurred, 'count': n} ORDER BY n DESC, recurred NULLS LAST)
        FROM (SELECT recurred, count(*) AS n FROM thyroid_records GROUP BY recurred))
