-- 48 hourly rows per cohort patient, one column per feature, before imputation.
WITH p AS (SELECT DISTINCT subject_id FROM ({icu_cohort}) c),
h AS (SELECT p.subject_id, CAST(x.hour AS INTEGER) AS hour FROM p CROSS JOIN range(48) x(hour)),
v AS ({last_value_per_slot})
SELECT h.subject_id, h.hour, {pivot_columns}
FROM h LEFT JOIN v ON h.subject_id = v.subject_id AND h.hour = v.slot
GROUP BY h.subject_id, h.hour
