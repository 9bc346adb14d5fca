-- Each admission's first service and surgical flag.
WITH r AS (
  SELECT hadm_id, curr_service,
         row_number() OVER (PARTITION BY hadm_id ORDER BY transfertime ASC NULLS FIRST, curr_service ASC NULLS FIRST) AS rn
  FROM services),
f AS (SELECT hadm_id, curr_service AS first_service FROM r WHERE rn = 1)
SELECT a.hadm_id, f.first_service,
       CAST(CASE WHEN lower(f.first_service) LIKE '%surg%' THEN 1 ELSE 0 END AS INTEGER) AS is_surgical
FROM admissions a LEFT JOIN f ON a.hadm_id = f.hadm_id
