-- The source as stored.
SELECT * FROM cell_measures
