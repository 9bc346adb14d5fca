-- Global mean of each feature over every row.
WITH m AS (
  SELECT feature, avg(number) AS mean FROM ({signal_numbers}) s GROUP BY feature
  UNION ALL
  SELECT 'gcs', avg(gcs) FROM ({gcs_score}) g),
f AS (SELECT * FROM (VALUES {feature_rows}) v(feature, ord))
SELECT f.feature, CAST(m.mean AS DOUBLE) AS mean FROM f LEFT JOIN m ON f.feature = m.feature
