-- Mortality of cohort stays per admission class.
WITH fs AS ({first_service}),
cls AS (
  SELECT a.hadm_id,
         CASE WHEN fs.is_surgical = 1 AND a.admission_type = 'ELECTIVE' THEN 'ScheduledSurgical'
              WHEN fs.is_surgical = 1 AND a.admission_type IS NOT NULL THEN 'UnscheduledSurgical'
              ELSE 'Medical' END AS admission_class
  FROM admissions a JOIN fs ON a.hadm_id = fs.hadm_id),
s AS (
  SELECT coalesce(cls.admission_class, 'Medical') AS admission_class, p.expire_flag AS label
  FROM ({icu_cohort}) c LEFT JOIN cls ON c.hadm_id = cls.hadm_id LEFT JOIN patients p ON c.subject_id = p.subject_id)
SELECT admission_class, count(*) AS stays, count(*) FILTER (WHERE label = 1) AS deaths,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS death_rate
FROM s GROUP BY admission_class
