-- Holdout recall and false alarms per patient group, and the distance from the model's own recall.
WITH hold AS (
  SELECT run_id, model, record_id, coalesce(label = 'Yes', false) AS positive, score > 0.5 AS flagged
  FROM holdout_scores WHERE fold IS NULL
), overall AS (
  SELECT run_id, model, avg(flagged::INT) FILTER (WHERE positive) AS recall FROM hold GROUP BY ALL
), patients AS (
  SELECT DISTINCT c.record_id, Sex, Cancer_Type, age_group,
         CASE WHEN Data_Source IN ('UCI_Breast_Ljubljana', 'WPBC', 'UCI_Thyroid_Recurrence') THEN 'real'
              ELSE 'generated' END AS origin
  FROM patient_cohort c JOIN (
{age_group_bucket}
  ) a USING (record_id)
), levels AS (
  UNPIVOT patients ON Sex, Cancer_Type, age_group, origin INTO NAME attribute VALUE level
)
SELECT h.run_id, h.model, attribute, level, count(*) AS rows, count(*) FILTER (WHERE positive) AS positives,
       avg(flagged::INT) FILTER (WHERE positive) AS recall,
       avg(flagged::INT) FILTER (WHERE NOT positive) AS false_alarm_rate,
       avg(flagged::INT) FILTER (WHERE positive) - any_value(o.recall) AS recall_gap
FROM hold h JOIN levels USING (record_id) JOIN overall o ON o.run_id = h.run_id AND o.model = h.model
GROUP BY h.run_id, h.model, attribute, level
