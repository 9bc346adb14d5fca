-- Chart rows not flagged as errors.
SELECT * FROM chartevents WHERE error IS NULL OR error <> 1
