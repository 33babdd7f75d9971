-- Non-null link ids that name no entity row, with the rows carrying them.
SELECT 'photo_on_disk' AS table_name, 'photo_id' AS column_name, photo_id AS id, COUNT(*) AS n_rows
FROM photo_on_disk WHERE photo_id IS NOT NULL AND photo_id NOT IN (SELECT photo_id FROM photo) GROUP BY photo_id
UNION ALL SELECT 'photo_on_disk', 'disk_id', disk_id, COUNT(*) FROM photo_on_disk
  WHERE disk_id IS NOT NULL AND disk_id NOT IN (SELECT disk_id FROM disk) GROUP BY disk_id
UNION ALL SELECT 'ram_on_disk', 'ram_id', ram_id, COUNT(*) FROM ram_on_disk
  WHERE ram_id IS NOT NULL AND ram_id NOT IN (SELECT ram_id FROM ram) GROUP BY ram_id
UNION ALL SELECT 'ram_on_disk', 'disk_id', disk_id, COUNT(*) FROM ram_on_disk
  WHERE disk_id IS NOT NULL AND disk_id NOT IN (SELECT disk_id FROM disk) GROUP BY disk_id
