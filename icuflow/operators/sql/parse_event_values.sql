-- First number in each signal row's value text.
SELECT feature, subject_id, row_id, itemid, charttime, value,
       TRY_CAST(NULLIF(regexp_extract(value, '[-+]?[0-9]*\.[0-9]+|[0-9]+'), '') AS DOUBLE) AS number
FROM ({select_signals}) s
