-- Nulls per column of the five inventory tables.
SELECT 'photo' AS table_name, 'photo_id' AS column_name, CAST(COUNT(*) - COUNT(photo_id) AS BIGINT) AS n_null FROM photo
UNION ALL SELECT 'photo', 'description', COUNT(*) - COUNT(description) FROM photo
UNION ALL SELECT 'photo', 'disk_size_needed', COUNT(*) - COUNT(disk_size_needed) FROM photo
UNION ALL SELECT 'disk', 'disk_id', COUNT(*) - COUNT(disk_id) FROM disk
UNION ALL SELECT 'disk', 'manufacturing_company', COUNT(*) - COUNT(manufacturing_company) FROM disk
UNION ALL SELECT 'disk', 'speed', COUNT(*) - COUNT(speed) FROM disk
UNION ALL SELECT 'disk', 'free_space', COUNT(*) - COUNT(free_space) FROM disk
UNION ALL SELECT 'disk', 'cost_per_byte', COUNT(*) - COUNT(cost_per_byte) FROM disk
UNION ALL SELECT 'ram', 'ram_id', COUNT(*) - COUNT(ram_id) FROM ram
UNION ALL SELECT 'ram', 'size', COUNT(*) - COUNT(size) FROM ram
UNION ALL SELECT 'ram', 'company', COUNT(*) - COUNT(company) FROM ram
UNION ALL SELECT 'photo_on_disk', 'photo_id', COUNT(*) - COUNT(photo_id) FROM photo_on_disk
UNION ALL SELECT 'photo_on_disk', 'disk_id', COUNT(*) - COUNT(disk_id) FROM photo_on_disk
UNION ALL SELECT 'ram_on_disk', 'ram_id', COUNT(*) - COUNT(ram_id) FROM ram_on_disk
UNION ALL SELECT 'ram_on_disk', 'disk_id', COUNT(*) - COUNT(disk_id) FROM ram_on_disk
