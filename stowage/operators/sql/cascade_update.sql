-- Link pairs whose disk moves to a new id: odd disk ids move up by 10^15.
WITH m AS (SELECT disk_id AS old_id, disk_id + 1000000000000000 AS new_id FROM disk WHERE disk_id % 2 <> 0)
SELECT 'photo_on_disk' AS link, l.photo_id AS entity_id, l.disk_id AS old_disk_id, m.new_id AS new_disk_id,
       COUNT(*) AS n_rows
FROM photo_on_disk l JOIN m ON m.old_id = l.disk_id GROUP BY l.photo_id, l.disk_id, m.new_id
UNION ALL
SELECT 'ram_on_disk', l.ram_id, l.disk_id, m.new_id, COUNT(*)
FROM ram_on_disk l JOIN m ON m.old_id = l.disk_id GROUP BY l.ram_id, l.disk_id, m.new_id
