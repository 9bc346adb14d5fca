-- Stay length in days and age at unit admission, raw and capped.
WITH m AS (
  SELECT s.icustay_id, s.subject_id,
         (floor(epoch_us(s.outtime) / 1000000.0) - floor(epoch_us(s.intime) / 1000000.0)) / 86400.0 AS los_days,
         (floor(epoch_us(s.intime) / 1000000.0) - floor(epoch_us(p.dob) / 1000000.0)) / 86400.0 / 365.242 AS age_years
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id)
SELECT *, CASE WHEN age_years >= 300 THEN 90.0 ELSE age_years END AS capped_age FROM m
