-- Answer every ram lookup with the stored row, or a not-found row.
SELECT l.lookup_id, l.key_id, (t.ram_id IS NOT NULL) AS found, t.size, t.company
FROM lookups l LEFT JOIN ram t ON t.ram_id = l.key_id
WHERE l.entity = 'ram'
