-- Per exact description: photos, copies, stored size and cost, most photos on one disk.
WITH pl AS (
  SELECT DISTINCT pod.photo_id, pod.disk_id
  FROM photo_on_disk pod
  WHERE pod.photo_id IN (SELECT photo_id FROM photo) AND pod.disk_id IN (SELECT disk_id FROM disk)
), placed AS (
  SELECT p.description, pl.disk_id, p.disk_size_needed, d.cost_per_byte
  FROM pl JOIN photo p ON p.photo_id = pl.photo_id JOIN disk d ON d.disk_id = pl.disk_id
)
SELECT descr.description,
       CAST((SELECT COUNT(*) FROM photo p WHERE p.description = descr.description) AS BIGINT) AS n_photos,
       CAST((SELECT COUNT(*) FROM placed x WHERE x.description = descr.description) AS BIGINT) AS n_copies,
       CAST(COALESCE((SELECT SUM(x.disk_size_needed) FROM placed x WHERE x.description = descr.description), 0)
            AS BIGINT) AS total_size,
       CAST(COALESCE((SELECT SUM(CAST(x.disk_size_needed AS BIGINT) * x.cost_per_byte) FROM placed x
                      WHERE x.description = descr.description), 0) AS BIGINT) AS total_cost,
       CAST(COALESCE((SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM placed x
                                          WHERE x.description = descr.description GROUP BY x.disk_id)), 0)
            AS BIGINT) AS max_on_one_disk
FROM (SELECT DISTINCT description FROM photo) descr
