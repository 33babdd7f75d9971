-- One row per disk: placements, stored size, mean size, RAM, exclusivity, fitting photos.
WITH pl AS (
  SELECT DISTINCT pod.photo_id, pod.disk_id
  FROM photo_on_disk pod
  WHERE pod.photo_id IN (SELECT photo_id FROM photo) AND pod.disk_id IN (SELECT disk_id FROM disk)
), att AS (
  SELECT DISTINCT rod.ram_id, rod.disk_id
  FROM ram_on_disk rod
  WHERE rod.ram_id IN (SELECT ram_id FROM ram) AND rod.disk_id IN (SELECT disk_id FROM disk)
)
SELECT d.disk_id,
       CAST((SELECT COUNT(*) FROM pl WHERE pl.disk_id = d.disk_id) AS BIGINT) AS n_photos,
       CAST(COALESCE((SELECT SUM(p.disk_size_needed) FROM pl JOIN photo p ON p.photo_id = pl.photo_id
                      WHERE pl.disk_id = d.disk_id), 0) AS BIGINT) AS total_size,
       CAST(COALESCE((SELECT AVG(p.disk_size_needed) FROM pl JOIN photo p ON p.photo_id = pl.photo_id
                      WHERE pl.disk_id = d.disk_id), 0.0) AS DOUBLE) AS avg_size,
       CAST(COALESCE((SELECT SUM(r.size) FROM att JOIN ram r ON r.ram_id = att.ram_id
                      WHERE att.disk_id = d.disk_id), 0) AS BIGINT) AS total_ram,
       NOT EXISTS (SELECT 1 FROM att JOIN ram r ON r.ram_id = att.ram_id
                   WHERE att.disk_id = d.disk_id AND r.company <> d.manufacturing_company) AS is_exclusive,
       CAST((SELECT COUNT(*) FROM photo p WHERE p.disk_size_needed <= d.free_space) AS BIGINT) AS n_fitting
FROM disk d
