-- Admission class of every ICU stay whose admission is known.
WITH fs AS ({first_service})
SELECT s.subject_id,
       CASE WHEN fs.is_surgical = 1 AND a.admission_type = 'ELECTIVE' THEN 'ScheduledSurgical'
            WHEN fs.is_surgical = 1 AND a.admission_type IS NOT NULL THEN 'UnscheduledSurgical'
            ELSE 'Medical' END AS admissiontype
FROM icustays s JOIN admissions a ON s.hadm_id = a.hadm_id JOIN fs ON fs.hadm_id = a.hadm_id
