-- The latest-dated record per kind, patient and code (null dates earliest, ties by row id).
WITH r AS (
  SELECT 'diagnosis' AS kind, d.subject_id, d.icd9_code AS code, a.admittime AS date, d.row_id
  FROM diagnoses_icd d LEFT JOIN admissions a ON d.hadm_id = a.hadm_id
  UNION ALL
  SELECT 'medication', subject_id, drug, startdate, row_id FROM prescriptions
  UNION ALL
  SELECT 'lab', l.subject_id, i.label, l.charttime, l.row_id
  FROM labevents l LEFT JOIN d_labitems i ON l.itemid = i.itemid),
k AS (SELECT * FROM r WHERE code IS NOT NULL AND subject_id IN (SELECT subject_id FROM patients)),
o AS (
  SELECT *, row_number() OVER (PARTITION BY kind, subject_id, code
                               ORDER BY date DESC NULLS LAST, row_id DESC NULLS LAST) AS rn
  FROM k)
SELECT kind, subject_id, code, date, row_id AS source_row_id FROM o WHERE rn = 1
