-- Each cohort patient's anchor: the earliest intime of the patient's cohort stays.
SELECT subject_id, min(intime) AS intime FROM ({icu_cohort}) c GROUP BY subject_id
