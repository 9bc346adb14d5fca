-- The last event per patient, feature and slot; a zero or unreadable winner erases the slot.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, feature, slot
                               ORDER BY charttime DESC, row_id DESC NULLS LAST, number DESC NULLS LAST) AS rn
  FROM ({event_hour_slots}) s)
SELECT subject_id, feature, slot, CASE WHEN number <> 0 THEN number END AS value FROM r WHERE rn = 1
