-- Answer every photo lookup with the stored row, or a not-found row.
SELECT l.lookup_id, l.key_id, (t.photo_id IS NOT NULL) AS found, t.description, t.disk_size_needed
FROM lookups l LEFT JOIN photo t ON t.photo_id = l.key_id
WHERE l.entity = 'photo'
