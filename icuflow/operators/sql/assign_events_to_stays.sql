-- Signal events with their recorded stay, or else the latest stay of the patient that contains their time.
WITH e AS ({select_signals}),
k AS (SELECT DISTINCT subject_id, charttime FROM e WHERE icustay_id IS NULL),
b AS (
  SELECT k.subject_id, k.charttime, arg_max(s.icustay_id, (s.intime, s.icustay_id)) AS found
  FROM k JOIN icustays s ON s.subject_id = k.subject_id AND k.charttime BETWEEN s.intime AND s.outtime
  GROUP BY k.subject_id, k.charttime)
SELECT e.feature, e.row_id, e.subject_id, e.charttime, coalesce(e.icustay_id, b.found) AS icustay_id,
       CASE WHEN e.icustay_id IS NOT NULL THEN 'record' WHEN b.found IS NOT NULL THEN 'time' ELSE 'none' END AS assigned_by
FROM e LEFT JOIN b ON e.subject_id = b.subject_id AND e.charttime = b.charttime
