-- One measured signal: every row of the event table with one of the item ids, raw values.
SELECT {columns}
FROM {table}
WHERE itemid IN ({items})
