-- Number of reported coma-score components per scored instant.
SELECT icustay_id, charttime, gcs,
       CAST((gcsmotor IS NOT NULL)::INTEGER + (gcsverbal IS NOT NULL)::INTEGER + (gcseyes IS NOT NULL)::INTEGER AS INTEGER) AS measured
FROM ({gcs_score}) g
