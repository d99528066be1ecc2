-- The thyroid source landed with values unchanged.
SELECT * FROM thyroid_records
