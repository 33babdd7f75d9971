-- Offending rows per table and rule.
WITH
photo_dup AS (SELECT photo_id FROM photo WHERE photo_id IS NOT NULL GROUP BY photo_id HAVING COUNT(*) > 1),
disk_dup AS (SELECT disk_id FROM disk WHERE disk_id IS NOT NULL GROUP BY disk_id HAVING COUNT(*) > 1),
ram_dup AS (SELECT ram_id FROM ram WHERE ram_id IS NOT NULL GROUP BY ram_id HAVING COUNT(*) > 1),
pod_dup AS (SELECT photo_id, disk_id FROM photo_on_disk WHERE photo_id IS NOT NULL AND disk_id IS NOT NULL
            GROUP BY photo_id, disk_id HAVING COUNT(*) > 1),
rod_dup AS (SELECT ram_id, disk_id FROM ram_on_disk WHERE ram_id IS NOT NULL AND disk_id IS NOT NULL
            GROUP BY ram_id, disk_id HAVING COUNT(*) > 1)
SELECT 'photo' AS table_name, 'not_null' AS rule,
       CAST(COUNT(*) FILTER (WHERE photo_id IS NULL OR description IS NULL OR disk_size_needed IS NULL) AS BIGINT) AS n_rows FROM photo
UNION ALL SELECT 'photo', 'check', COUNT(*) FILTER (WHERE photo_id <= 0 OR disk_size_needed < 0) FROM photo
UNION ALL SELECT 'photo', 'unique', COUNT(*) FILTER (WHERE photo_id IN (SELECT photo_id FROM photo_dup)) FROM photo
UNION ALL SELECT 'photo', 'foreign_key', 0
UNION ALL SELECT 'disk', 'not_null', COUNT(*) FILTER (WHERE disk_id IS NULL OR manufacturing_company IS NULL OR speed IS NULL
                                                      OR free_space IS NULL OR cost_per_byte IS NULL) FROM disk
UNION ALL SELECT 'disk', 'check', COUNT(*) FILTER (WHERE disk_id <= 0 OR speed <= 0 OR free_space < 0 OR cost_per_byte <= 0) FROM disk
UNION ALL SELECT 'disk', 'unique', COUNT(*) FILTER (WHERE disk_id IN (SELECT disk_id FROM disk_dup)) FROM disk
UNION ALL SELECT 'disk', 'foreign_key', 0
UNION ALL SELECT 'ram', 'not_null', COUNT(*) FILTER (WHERE ram_id IS NULL OR size IS NULL OR company IS NULL) FROM ram
UNION ALL SELECT 'ram', 'check', COUNT(*) FILTER (WHERE ram_id <= 0 OR size <= 0) FROM ram
UNION ALL SELECT 'ram', 'unique', COUNT(*) FILTER (WHERE ram_id IN (SELECT ram_id FROM ram_dup)) FROM ram
UNION ALL SELECT 'ram', 'foreign_key', 0
UNION ALL SELECT 'photo_on_disk', 'not_null', COUNT(*) FILTER (WHERE photo_id IS NULL OR disk_id IS NULL) FROM photo_on_disk
UNION ALL SELECT 'photo_on_disk', 'check', 0
UNION ALL SELECT 'photo_on_disk', 'unique', COUNT(*) FROM photo_on_disk x
  WHERE EXISTS (SELECT 1 FROM pod_dup d WHERE d.photo_id = x.photo_id AND d.disk_id = x.disk_id)
UNION ALL SELECT 'photo_on_disk', 'foreign_key', COUNT(*) FILTER (
  WHERE (photo_id IS NOT NULL AND photo_id NOT IN (SELECT photo_id FROM photo))
     OR (disk_id IS NOT NULL AND disk_id NOT IN (SELECT disk_id FROM disk))) FROM photo_on_disk
UNION ALL SELECT 'ram_on_disk', 'not_null', COUNT(*) FILTER (WHERE ram_id IS NULL OR disk_id IS NULL) FROM ram_on_disk
UNION ALL SELECT 'ram_on_disk', 'check', 0
UNION ALL SELECT 'ram_on_disk', 'unique', COUNT(*) FROM ram_on_disk x
  WHERE EXISTS (SELECT 1 FROM rod_dup d WHERE d.ram_id = x.ram_id AND d.disk_id = x.disk_id)
UNION ALL SELECT 'ram_on_disk', 'foreign_key', COUNT(*) FILTER (
  WHERE (ram_id IS NOT NULL AND ram_id NOT IN (SELECT ram_id FROM ram))
     OR (disk_id IS NOT NULL AND disk_id NOT IN (SELECT disk_id FROM disk))) FROM ram_on_disk
