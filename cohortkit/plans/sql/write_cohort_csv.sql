-- The cohort, unchanged after a text round trip.
SELECT * FROM patient_cohort
