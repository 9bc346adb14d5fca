-- Distinct patients with a diagnosis code in one comorbidity block (codes padded to 5).
SELECT DISTINCT subject_id FROM diagnoses_icd
WHERE {condition}
