-- Each patient's first ICU stay when the patient is an adult and the stay lasts two days.
WITH j AS (
  SELECT s.subject_id, s.hadm_id, s.icustay_id, s.intime, s.outtime, p.dob,
         CAST(rank() OVER (PARTITION BY s.subject_id ORDER BY s.intime ASC NULLS FIRST) AS INTEGER) AS icustay_id_order
  FROM icustays s JOIN patients p ON s.subject_id = p.subject_id),
m AS (
  SELECT subject_id, hadm_id, icustay_id, intime,
         (floor(epoch_us(outtime) / 1000000.0) - floor(epoch_us(intime) / 1000000.0)) / 86400.0 AS icu_length_of_stay,
         (floor(epoch_us(intime) / 1000000.0) - floor(epoch_us(dob) / 1000000.0)) / 86400.0 / 365.242 AS age,
         icustay_id_order
  FROM j WHERE icustay_id_order = 1)
SELECT * FROM m WHERE age >= 16 AND icu_length_of_stay >= 2
