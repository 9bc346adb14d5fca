-- Share of cohort patients with a usable first-48-hour measurement, per feature.
WITH e AS (SELECT DISTINCT feature, subject_id FROM ({events_in_window}) w WHERE number IS NOT NULL AND number <> 0),
k AS (SELECT feature, count(*) AS patients FROM e GROUP BY feature),
n AS (SELECT count(DISTINCT subject_id) AS n FROM ({icu_cohort}) c),
f AS (SELECT * FROM (VALUES {feature_rows}) v(feature, ord))
SELECT f.feature, coalesce(k.patients, 0) AS patients,
       CASE WHEN n.n = 0 THEN NULL ELSE CAST(coalesce(k.patients, 0) AS DOUBLE) / n.n END AS fraction
FROM f CROSS JOIN n LEFT JOIN k ON f.feature = k.feature
