-- What each delete call would remove from the clean snapshot.
WITH calls AS (SELECT DISTINCT ON (seq) * FROM change_requests ORDER BY seq),
pl AS (SELECT DISTINCT photo_id, disk_id FROM photo_on_disk
       WHERE photo_id IN (SELECT photo_id FROM photo) AND disk_id IN (SELECT disk_id FROM disk)),
att AS (SELECT DISTINCT ram_id, disk_id FROM ram_on_disk
        WHERE ram_id IN (SELECT ram_id FROM ram) AND disk_id IN (SELECT disk_id FROM disk))
SELECT seq, call,
  CAST(CASE
    WHEN call = 'delete_photo' THEN (SELECT COUNT(*) FROM photo p WHERE p.photo_id = c.photo.photo_id AND c.photo.photo_id > 0)
    WHEN call = 'delete_disk' THEN (SELECT COUNT(*) FROM disk d WHERE d.disk_id = c.disk_id AND c.disk_id > 0)
    ELSE (SELECT COUNT(*) FROM ram x WHERE x.ram_id = c.ram_id AND c.ram_id > 0) END AS BIGINT) AS n_entity,
  CAST(CASE
    WHEN call = 'delete_photo' THEN (SELECT COUNT(*) FROM pl WHERE pl.photo_id = c.photo.photo_id AND c.photo.photo_id > 0)
    WHEN call = 'delete_disk' THEN (SELECT COUNT(*) FROM pl WHERE pl.disk_id = c.disk_id AND c.disk_id > 0)
                                 + (SELECT COUNT(*) FROM att WHERE att.disk_id = c.disk_id AND c.disk_id > 0)
    ELSE (SELECT COUNT(*) FROM att WHERE att.ram_id = c.ram_id AND c.ram_id > 0) END AS BIGINT) AS n_links
FROM calls c WHERE call IN ('delete_photo', 'delete_disk', 'delete_ram')
