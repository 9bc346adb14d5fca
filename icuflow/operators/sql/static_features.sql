-- Per-stay one-hot admission class, capped and imputed age and the hem flag.
WITH r AS (
  SELECT t.subject_id,
         CAST(t.admissiontype = 'Medical' AS INTEGER) AS ad_m,
         CAST(t.admissiontype = 'UnscheduledSurgical' AS INTEGER) AS ad_u,
         CAST(t.admissiontype = 'ScheduledSurgical' AS INTEGER) AS ad_s,
         CASE WHEN c.age >= 300 THEN 90.0 ELSE c.age END AS age,
         CAST(CASE WHEN h.subject_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS hem
  FROM ({admission_type}) t
  LEFT JOIN ({icu_cohort}) c ON t.subject_id = c.subject_id
  LEFT JOIN ({comorbidity_hem}) h ON t.subject_id = h.subject_id)
SELECT subject_id, ad_m, ad_u, ad_s, coalesce(age, (SELECT avg(age) FROM r)) AS age, hem FROM r
