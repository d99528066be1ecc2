-- The stored evaluation reports, unchanged after a JSON round trip.
SELECT * FROM model_evaluations
