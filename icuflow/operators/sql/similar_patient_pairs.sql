-- Per patient, the smallest patient with the same concepts and the number of others with a Jaccard index of 0.5 or more.
WITH s AS (SELECT DISTINCT subject_id, kind, code FROM ({latest_per_concept}) l),
c AS (SELECT subject_id, list(kind || chr(0) || code ORDER BY kind, code) AS concepts FROM s GROUP BY subject_id),
k AS (SELECT subject_id, min(subject_id) OVER (PARTITION BY concepts) AS class_id FROM c),
w AS (SELECT src, dst FROM ({all_pairs_jaccard}) a WHERE weight >= 0.5),
n AS (SELECT id, count(*) AS links FROM (SELECT src AS id FROM w UNION ALL SELECT dst FROM w) b GROUP BY id)
SELECT p.subject_id, coalesce(k.class_id, p.subject_id) AS class_id, coalesce(n.links, 0) AS links
FROM (SELECT DISTINCT subject_id FROM patients) p
LEFT JOIN k ON k.subject_id = p.subject_id LEFT JOIN n ON n.id = p.subject_id
