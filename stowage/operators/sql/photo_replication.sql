-- Copies and storage cost of every photo.
WITH pl AS (
  SELECT DISTINCT pod.photo_id, pod.disk_id
  FROM photo_on_disk pod
  WHERE pod.photo_id IN (SELECT photo_id FROM photo) AND pod.disk_id IN (SELECT disk_id FROM disk)
)
SELECT p.photo_id,
       CAST((SELECT COUNT(*) FROM pl WHERE pl.photo_id = p.photo_id) AS BIGINT) AS n_copies,
       CAST(COALESCE((SELECT SUM(CAST(p.disk_size_needed AS BIGINT) * d.cost_per_byte)
                      FROM pl JOIN disk d ON d.disk_id = pl.disk_id WHERE pl.photo_id = p.photo_id), 0)
            AS BIGINT) AS total_cost
FROM photo p
