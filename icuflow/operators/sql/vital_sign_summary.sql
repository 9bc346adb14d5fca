-- First-48-hour summary statistics of usable values per cohort patient and feature.
WITH u AS (SELECT * FROM ({events_in_window}) e WHERE number IS NOT NULL AND number <> 0)
SELECT subject_id, feature, count(*) AS n, min(number) AS min, max(number) AS max, avg(number) AS mean,
       arg_min(number, (charttime, row_id, number)) AS first,
       arg_max(number, (charttime, row_id, number)) AS last
FROM u GROUP BY subject_id, feature
