-- Link rows removed because a delete call names their photo, module or disk.
WITH dp AS (SELECT DISTINCT photo.photo_id AS id FROM change_requests WHERE call = 'delete_photo' AND photo.photo_id IS NOT NULL),
     dd AS (SELECT DISTINCT disk_id AS id FROM change_requests WHERE call = 'delete_disk' AND disk_id IS NOT NULL),
     dr AS (SELECT DISTINCT ram_id AS id FROM change_requests WHERE call = 'delete_ram' AND ram_id IS NOT NULL)
SELECT 'photo_on_disk' AS link, photo_id AS entity_id, disk_id, COUNT(*) AS n_removed FROM photo_on_disk
WHERE photo_id IN (SELECT id FROM dp) OR disk_id IN (SELECT id FROM dd)
GROUP BY photo_id, disk_id
UNION ALL
SELECT 'ram_on_disk', ram_id, disk_id, COUNT(*) FROM ram_on_disk
WHERE ram_id IN (SELECT id FROM dr) OR disk_id IN (SELECT id FROM dd)
GROUP BY ram_id, disk_id
