-- Coma scores with the cohort patient of their stay.
SELECT g.icustay_id, g.charttime, c.subject_id, g.gcs, g.gcsmotor, g.gcsverbal, g.gcseyes, g.endotrachflag
FROM ({gcs_score}) g LEFT JOIN ({icu_cohort}) c ON g.icustay_id = c.icustay_id
