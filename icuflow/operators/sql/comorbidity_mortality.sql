-- Mortality of distinct cohort patients with and without each comorbidity.
WITH pop AS (
  SELECT DISTINCT c.subject_id FROM ({icu_cohort}) c),
j AS (
  SELECT f.aids, f.hem, f.mets, p.expire_flag
  FROM pop JOIN ({comorbidity_flags}) f ON pop.subject_id = f.subject_id
  LEFT JOIN patients p ON pop.subject_id = p.subject_id),
u AS (
  SELECT 'aids' AS comorbidity, aids AS flag, expire_flag FROM j
  UNION ALL SELECT 'hem', hem, expire_flag FROM j
  UNION ALL SELECT 'mets', mets, expire_flag FROM j)
SELECT comorbidity, CAST(flag AS INTEGER) AS flag, count(*) AS patients, count(*) FILTER (WHERE expire_flag = 1) AS deaths,
       CAST(count(*) FILTER (WHERE expire_flag = 1) AS DOUBLE) / count(*) AS death_rate
FROM u GROUP BY comorbidity, flag
