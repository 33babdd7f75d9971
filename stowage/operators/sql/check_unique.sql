-- Entity keys and link pairs held by more than one row.
SELECT 'photo' AS table_name, photo_id AS id, CAST(NULL AS BIGINT) AS disk_id, COUNT(*) AS n_rows
FROM photo WHERE photo_id IS NOT NULL GROUP BY photo_id HAVING COUNT(*) > 1
UNION ALL SELECT 'disk', disk_id, NULL, COUNT(*) FROM disk WHERE disk_id IS NOT NULL GROUP BY disk_id HAVING COUNT(*) > 1
UNION ALL SELECT 'ram', ram_id, NULL, COUNT(*) FROM ram WHERE ram_id IS NOT NULL GROUP BY ram_id HAVING COUNT(*) > 1
UNION ALL SELECT 'photo_on_disk', photo_id, disk_id, COUNT(*) FROM photo_on_disk
  WHERE photo_id IS NOT NULL AND disk_id IS NOT NULL GROUP BY photo_id, disk_id HAVING COUNT(*) > 1
UNION ALL SELECT 'ram_on_disk', ram_id, disk_id, COUNT(*) FROM ram_on_disk
  WHERE ram_id IS NOT NULL AND disk_id IS NOT NULL GROUP BY ram_id, disk_id HAVING COUNT(*) > 1
