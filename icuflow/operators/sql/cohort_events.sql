-- Signal rows of cohort patients at any time.
SELECT * FROM ({select_signals}) s
WHERE subject_id IN (SELECT subject_id FROM ({icu_cohort}) c)
