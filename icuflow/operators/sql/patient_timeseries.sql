-- The imputed matrix: seed empty series with the mean at hour 0, then fill forward and back.
WITH g AS ({hourly_grid}),
m AS (SELECT * FROM ({feature_means}) fm),
s AS (
  SELECT subject_id, hour, {seed_columns}
  FROM g),
f AS (
  SELECT subject_id, hour, {ffill_columns}
  FROM s WINDOW w AS (PARTITION BY subject_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT subject_id, hour, {bfill_columns}
FROM f WINDOW w AS (PARTITION BY subject_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
