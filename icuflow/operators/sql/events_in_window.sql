-- Cohort patients' events within 48 hours of their anchor time.
WITH c AS ({icu_cohort}),
e AS (
  SELECT subject_id, feature, row_id, charttime, value, number FROM ({signal_numbers}) s
  UNION ALL
  SELECT c.subject_id, 'gcs', CAST(NULL AS BIGINT), g.charttime, CAST(NULL AS VARCHAR), g.gcs
  FROM ({gcs_score}) g JOIN c ON g.icustay_id = c.icustay_id),
a AS (SELECT subject_id, min(intime) AS anchor FROM c GROUP BY subject_id)
SELECT e.subject_id, e.feature, e.row_id, e.charttime,
       CAST(floor(epoch_us(e.charttime) / 1000000.0) - floor(epoch_us(a.anchor) / 1000000.0) AS BIGINT) AS elapsed_seconds,
       e.value, e.number
FROM e JOIN a ON e.subject_id = a.subject_id
WHERE e.charttime >= a.anchor AND e.charttime <= a.anchor + INTERVAL 48 HOUR
