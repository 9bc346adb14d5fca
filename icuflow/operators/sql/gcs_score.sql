-- Coma score per stay and instant with carry-forward and intubation rules.
WITH rows AS (
  SELECT icustay_id, charttime, itemid, valuenum,
         (itemid = 723 AND value = '1.0 ET/Trach') OR (itemid = 223900 AND value = 'No Response-ETT') AS ett
  FROM chartevents
  WHERE (error IS NULL OR error <> 1) AND itemid IN (454, 223901, 723, 223900, 184, 220739)),
g AS (
  SELECT icustay_id, charttime,
         max(CASE WHEN itemid IN (454, 223901) THEN valuenum END) AS motor,
         max(CASE WHEN coalesce(ett, false) THEN 0.0 WHEN itemid IN (723, 223900) THEN valuenum END) AS verbal,
         max(CASE WHEN itemid IN (184, 220739) THEN valuenum END) AS eyes,
         CAST(max(CASE WHEN coalesce(ett, false) THEN 1 ELSE 0 END) AS INTEGER) AS endotrachflag
  FROM rows GROUP BY icustay_id, charttime),
p AS (
  SELECT *,
         lag(charttime) OVER w AS prev_time, lag(motor) OVER w AS lm, lag(verbal) OVER w AS lv, lag(eyes) OVER w AS le
  FROM g WINDOW w AS (PARTITION BY icustay_id ORDER BY charttime)),
q AS (
  SELECT icustay_id, charttime, motor, verbal, eyes, endotrachflag,
         CASE WHEN icustay_id IS NOT NULL AND prev_time > charttime - INTERVAL 6 HOUR THEN lm END AS pm,
         CASE WHEN icustay_id IS NOT NULL AND prev_time > charttime - INTERVAL 6 HOUR THEN lv END AS pv,
         CASE WHEN icustay_id IS NOT NULL AND prev_time > charttime - INTERVAL 6 HOUR THEN le END AS pe
  FROM p)
SELECT icustay_id, charttime,
       CAST(CASE WHEN verbal = 0 THEN 15
            WHEN verbal IS NULL AND pv = 0 THEN 15
            WHEN pv = 0 THEN coalesce(motor, 6) + coalesce(verbal, 5) + coalesce(eyes, 4)
            ELSE coalesce(motor, pm, 6) + coalesce(verbal, pv, 5) + coalesce(eyes, pe, 4) END AS DOUBLE) AS gcs,
       CAST(coalesce(motor, pm) AS DOUBLE) AS gcsmotor,
       CAST(coalesce(verbal, pv) AS DOUBLE) AS gcsverbal,
       CAST(coalesce(eyes, pe) AS DOUBLE) AS gcseyes,
       endotrachflag
FROM q
