-- All twelve measured signals as one long table tagged by feature.
SELECT CASE {chart_case} END AS feature, subject_id, hadm_id, icustay_id, itemid, row_id, charttime, value
FROM chartevents WHERE itemid IN ({chart_items})
UNION ALL
SELECT CASE {lab_case} END AS feature, subject_id, hadm_id, CAST(NULL AS BIGINT) AS icustay_id, itemid, row_id, charttime, value
FROM labevents WHERE itemid IN ({lab_items})
UNION ALL
SELECT CASE {output_case} END AS feature, subject_id, hadm_id, icustay_id, itemid, row_id, charttime, value
FROM outputevents WHERE itemid IN ({output_items})
