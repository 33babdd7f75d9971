-- Every disk ranked by how many photos fit on it.
WITH fits AS (
  SELECT d.disk_id, d.speed,
         CAST((SELECT COUNT(*) FROM photo p WHERE p.disk_size_needed <= d.free_space) AS BIGINT) AS n_fitting
  FROM disk d
)
SELECT disk_id, CAST(ROW_NUMBER() OVER (ORDER BY n_fitting DESC, speed DESC, disk_id) AS BIGINT) AS rank,
       n_fitting
FROM fits
