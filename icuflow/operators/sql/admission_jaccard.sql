-- Diagnosis-set Jaccard index of each admission with the patient's previous admission.
WITH p AS (
  SELECT hadm_id, subject_id, lag(hadm_id) OVER (PARTITION BY subject_id ORDER BY admittime ASC NULLS FIRST, hadm_id) AS prev_hadm_id
  FROM admissions),
c AS (SELECT DISTINCT hadm_id, icd9_code FROM diagnoses_icd WHERE icd9_code IS NOT NULL),
n AS (SELECT hadm_id, count(*) AS n FROM c GROUP BY hadm_id),
i AS (
  SELECT p.hadm_id, count(*) AS inter FROM p JOIN c a ON a.hadm_id = p.hadm_id
  JOIN c b ON b.hadm_id = p.prev_hadm_id AND b.icd9_code = a.icd9_code GROUP BY p.hadm_id)
SELECT p.hadm_id, p.prev_hadm_id, p.subject_id,
       CASE WHEN coalesce(na.n, 0) + coalesce(nb.n, 0) - coalesce(i.inter, 0) = 0 THEN 0.0
            ELSE CAST(coalesce(i.inter, 0) AS DOUBLE) / (coalesce(na.n, 0) + coalesce(nb.n, 0) - coalesce(i.inter, 0)) END AS jaccard
FROM p LEFT JOIN n na ON na.hadm_id = p.hadm_id LEFT JOIN n nb ON nb.hadm_id = p.prev_hadm_id
LEFT JOIN i ON i.hadm_id = p.hadm_id
WHERE p.prev_hadm_id IS NOT NULL
