-- Answer every disk lookup with the stored row, or a not-found row.
SELECT l.lookup_id, l.key_id, (t.disk_id IS NOT NULL) AS found, t.manufacturing_company, t.speed, t.free_space, t.cost_per_byte
FROM lookups l LEFT JOIN disk t ON t.disk_id = l.key_id
WHERE l.entity = 'disk'
