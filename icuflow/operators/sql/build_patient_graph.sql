-- Edges of the patient-concept graph: one each way per latest record.
WITH l AS ({latest_per_concept}),
c AS (
  SELECT kind, code,
         (SELECT max(subject_id) FROM patients) + row_number() OVER (ORDER BY kind, code) AS id
  FROM (SELECT DISTINCT kind, code FROM l) d)
SELECT l.subject_id AS src, c.id AS dst, l.kind, l.code, l.date, l.source_row_id
FROM l JOIN c ON l.kind = c.kind AND l.code = c.code
UNION ALL
SELECT c.id, l.subject_id, l.kind, l.code, l.date, l.source_row_id
FROM l JOIN c ON l.kind = c.kind AND l.code = c.code
