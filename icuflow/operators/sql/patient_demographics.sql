-- The demographics table.
SELECT subject_id, gender, dob, dod, expire_flag FROM patients WHERE subject_id IS NOT NULL
