-- Tier and prediction from the unrounded percentage; the shown percentage is rounded to 2 places.
SELECT run_id, model, record_id,
       round_even(score * 100.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS probability_percentage,
       CASE WHEN score * 100.0::DOUBLE > 50 THEN 'Yes' ELSE 'No' END AS prediction,
       CASE WHEN score * 100.0::DOUBLE > 60 THEN 'High' WHEN score * 100.0::DOUBLE > 35 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM holdout_scores
