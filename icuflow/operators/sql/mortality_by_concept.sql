-- Mortality of cohort patients with and without each diagnosis code and drug.
WITH pop AS (
  SELECT c.subject_id, coalesce(p.expire_flag = 1, false) AS died
  FROM (SELECT DISTINCT subject_id FROM ({icu_cohort}) i) c LEFT JOIN patients p ON c.subject_id = p.subject_id),
r AS (
  SELECT subject_id, 'diagnosis' AS kind, lower(trim(icd9_code)) AS code FROM diagnoses_icd
  UNION SELECT subject_id, 'medication', lower(trim(drug)) FROM prescriptions),
n AS (SELECT count(*) AS patients, count(*) FILTER (WHERE died) AS deaths FROM pop),
g AS (
  SELECT kind, code, count(*) AS patients, count(*) FILTER (WHERE died) AS deaths
  FROM r JOIN pop ON r.subject_id = pop.subject_id WHERE code <> '' GROUP BY kind, code),
o AS (
  SELECT g.*, g.deaths / g.patients AS death_rate,
         (n.deaths - g.deaths) / nullif(n.patients - g.patients, 0) AS other_death_rate
  FROM g CROSS JOIN n)
SELECT *, death_rate / nullif(other_death_rate, 0) AS risk_ratio FROM o
