-- The ten patients most similar to the smallest patient id by Jaccard index of concept sets.
WITH s AS (SELECT DISTINCT subject_id, kind, code FROM ({latest_per_concept}) l),
src AS (SELECT min(subject_id) AS id FROM patients),
n AS (SELECT subject_id, count(*) AS size FROM s GROUP BY subject_id),
mine AS (SELECT kind, code FROM s WHERE subject_id = (SELECT id FROM src)),
i AS (SELECT s.subject_id, count(*) AS inter FROM s JOIN mine ON s.kind = mine.kind AND s.code = mine.code
      GROUP BY s.subject_id),
c AS (
  SELECT DISTINCT p.subject_id FROM patients p WHERE p.subject_id <> (SELECT id FROM src)),
scored AS (
  SELECT c.subject_id,
         coalesce(i.inter, 0) AS inter,
         coalesce((SELECT size FROM n WHERE subject_id = (SELECT id FROM src)), 0) + coalesce(n.size, 0)
           - coalesce(i.inter, 0) AS uni
  FROM c LEFT JOIN i ON c.subject_id = i.subject_id LEFT JOIN n ON c.subject_id = n.subject_id),
sim AS (SELECT subject_id, CASE WHEN uni = 0 THEN 0.0 ELSE CAST(inter AS DOUBLE) / uni END AS similarity FROM scored)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, subject_id) AS INTEGER) AS rank, subject_id, similarity
FROM sim ORDER BY similarity DESC, subject_id LIMIT 10
