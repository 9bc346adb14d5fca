-- Windowed events with their shifted hourly slot.
SELECT subject_id, feature, row_id, charttime, number,
       CAST(least(47, greatest(0, floor(elapsed_seconds / 3600) - 1)) AS INTEGER) AS slot
FROM ({events_in_window}) e
