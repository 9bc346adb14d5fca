-- Characteristics of the cohort stays of survivors and deceased.
WITH m AS (
  SELECT subject_id, {patient_mean_columns}
  FROM ({events_in_window}) e WHERE number <> 0 GROUP BY subject_id),
k AS (
  SELECT a.hadm_id, CASE WHEN fs.is_surgical = 0 OR a.admission_type IS NULL THEN 'medical'
                         WHEN a.admission_type = 'ELECTIVE' THEN 'scheduled' ELSE 'unscheduled' END AS class
  FROM admissions a JOIN ({first_service}) fs ON fs.hadm_id = a.hadm_id),
s AS (
  SELECT p.expire_flag AS died, CASE WHEN c.age >= 300 THEN 90.0 ELSE c.age END AS age, c.icu_length_of_stay AS los_days,
         p.gender = 'F' AS female, f.aids, f.hem, f.mets, k.class = 'scheduled' AS scheduled_surgical,
         k.class = 'unscheduled' AS unscheduled_surgical, k.class = 'medical' AS medical, {feature_names}
  FROM ({icu_cohort}) c JOIN patients p ON c.subject_id = p.subject_id
  LEFT JOIN ({comorbidity_flags}) f ON c.subject_id = f.subject_id
  LEFT JOIN k ON c.hadm_id = k.hadm_id LEFT JOIN m ON c.subject_id = m.subject_id),
d AS (SELECT died, COLUMNS(* EXCLUDE died)::DOUBLE FROM s),
l AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR characteristic IN (COLUMNS(* EXCLUDE died)))),
names AS (SELECT DISTINCT x.died, characteristic FROM l CROSS JOIN (VALUES (0), (1)) x(died))
SELECT names.died, names.characteristic, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, median(v) AS median
FROM names LEFT JOIN l ON l.died = names.died AND l.characteristic = names.characteristic
GROUP BY names.died, names.characteristic
