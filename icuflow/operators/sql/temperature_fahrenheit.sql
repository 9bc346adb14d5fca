-- Body temperatures on the Fahrenheit scale; readings below 50 are Celsius.
WITH t AS (
  SELECT subject_id, icustay_id, row_id, itemid, charttime,
         TRY_CAST(NULLIF(regexp_extract(value, '[-+]?[0-9]*\.[0-9]+|[0-9]+'), '') AS DOUBLE) AS number
  FROM chartevents WHERE itemid IN (678, 223761, 676, 223762))
SELECT *, CASE WHEN number >= 50 THEN number ELSE number * 1.8 + 32 END AS fahrenheit FROM t
