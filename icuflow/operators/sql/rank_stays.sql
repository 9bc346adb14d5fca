-- Rank of every stay within its patient by intime, nulls first.
SELECT icustay_id, subject_id, intime,
       CAST(rank() OVER (PARTITION BY subject_id ORDER BY intime ASC NULLS FIRST) AS INTEGER) AS stay_rank
FROM icustays
