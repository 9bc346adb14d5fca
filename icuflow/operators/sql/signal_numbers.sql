-- Parsed numbers of the long signal table, temperatures in Fahrenheit.
WITH p AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(value, '[-+]?[0-9]*\.[0-9]+|[0-9]+'), '') AS DOUBLE) AS n
  FROM ({select_signals}) s)
SELECT feature, subject_id, hadm_id, icustay_id, itemid, row_id, charttime, value,
       CASE WHEN feature = 'body_temperature' AND n < 50 THEN n * 1.8 + 32 ELSE n END AS number
FROM p
