-- Distinct non-null link pairs whose ids exist.
SELECT DISTINCT 'photo_on_disk' AS link, photo_id AS entity_id, disk_id FROM photo_on_disk
WHERE photo_id IN (SELECT photo_id FROM photo) AND disk_id IN (SELECT disk_id FROM disk)
UNION ALL
SELECT DISTINCT 'ram_on_disk', ram_id, disk_id FROM ram_on_disk
WHERE ram_id IN (SELECT ram_id FROM ram) AND disk_id IN (SELECT disk_id FROM disk)
