-- Lowest coma score and number of scored instants in each cohort stay's first 24 hours.
WITH c AS ({icu_cohort}),
d AS (
  SELECT g.icustay_id, min(g.gcs) AS min_gcs, count(*) AS n
  FROM ({gcs_score}) g JOIN c ON g.icustay_id = c.icustay_id
  WHERE g.charttime >= c.intime AND g.charttime < c.intime + INTERVAL 24 HOUR
  GROUP BY g.icustay_id)
SELECT c.icustay_id, c.subject_id, CAST(d.min_gcs AS DOUBLE) AS min_gcs, coalesce(d.n, 0) AS n_assessments
FROM c LEFT JOIN d ON c.icustay_id = d.icustay_id
