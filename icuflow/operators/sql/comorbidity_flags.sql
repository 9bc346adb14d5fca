-- Every patient's aids, hem and mets flags from one pass over the diagnoses.
WITH f AS (
  SELECT subject_id,
         max(CASE WHEN {aids} THEN 1 ELSE 0 END) AS aids,
         max(CASE WHEN {hem} THEN 1 ELSE 0 END) AS hem,
         max(CASE WHEN {mets} THEN 1 ELSE 0 END) AS mets
  FROM diagnoses_icd GROUP BY subject_id)
SELECT p.subject_id, CAST(coalesce(f.aids, 0) AS INTEGER) AS aids, CAST(coalesce(f.hem, 0) AS INTEGER) AS hem,
       CAST(coalesce(f.mets, 0) AS INTEGER) AS mets
FROM patients p LEFT JOIN f ON p.subject_id = f.subject_id
