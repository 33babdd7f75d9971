-- The constraint each call would break if it ran alone on the clean snapshot.
WITH calls AS (SELECT DISTINCT ON (seq) * FROM change_requests ORDER BY seq),
r AS (
  SELECT seq, call,
    CASE
      WHEN call = 'add_photo' THEN CASE
        WHEN photo.photo_id IS NULL OR photo.description IS NULL OR photo.disk_size_needed IS NULL THEN 'null_argument'
        WHEN photo.photo_id <= 0 OR photo.disk_size_needed < 0 THEN 'bad_value' END
      WHEN call = 'add_disk' THEN CASE
        WHEN disk.disk_id IS NULL OR disk.manufacturing_company IS NULL OR disk.speed IS NULL
             OR disk.free_space IS NULL OR disk.cost_per_byte IS NULL THEN 'null_argument'
        WHEN disk.disk_id <= 0 OR disk.speed <= 0 OR disk.free_space < 0 OR disk.cost_per_byte <= 0 THEN 'bad_value' END
      WHEN call = 'add_ram' THEN CASE
        WHEN ram.ram_id IS NULL OR ram.size IS NULL OR ram.company IS NULL THEN 'null_argument'
        WHEN ram.ram_id <= 0 OR ram.size <= 0 THEN 'bad_value' END
      WHEN call = 'add_disk_and_photo' THEN CASE
        WHEN photo.photo_id IS NULL OR photo.description IS NULL OR photo.disk_size_needed IS NULL
             OR disk.disk_id IS NULL OR disk.manufacturing_company IS NULL OR disk.speed IS NULL
             OR disk.free_space IS NULL OR disk.cost_per_byte IS NULL THEN 'null_argument'
        WHEN photo.photo_id <= 0 OR photo.disk_size_needed < 0 OR disk.disk_id <= 0 OR disk.speed <= 0
             OR disk.free_space < 0 OR disk.cost_per_byte <= 0 THEN 'bad_value' END
      WHEN call = 'delete_photo' THEN CASE
        WHEN photo.photo_id IS NULL THEN 'null_argument' WHEN photo.photo_id <= 0 THEN 'bad_value' END
      WHEN call IN ('add_photo_to_disk', 'remove_photo_from_disk') THEN CASE
        WHEN photo.photo_id IS NULL OR disk_id IS NULL THEN 'null_argument'
        WHEN photo.photo_id <= 0 OR disk_id <= 0 THEN 'bad_value' END
      WHEN call = 'delete_disk' THEN CASE
        WHEN disk_id IS NULL THEN 'null_argument' WHEN disk_id <= 0 THEN 'bad_value' END
      WHEN call = 'delete_ram' THEN CASE
        WHEN ram_id IS NULL THEN 'null_argument' WHEN ram_id <= 0 THEN 'bad_value' END
      WHEN call IN ('add_ram_to_disk', 'remove_ram_from_disk') THEN CASE
        WHEN ram_id IS NULL OR disk_id IS NULL THEN 'null_argument'
        WHEN ram_id <= 0 OR disk_id <= 0 THEN 'bad_value' END
    END AS reason, photo, disk, ram, disk_id, ram_id
  FROM calls
),
pl AS (SELECT DISTINCT photo_id, disk_id FROM photo_on_disk
       WHERE photo_id IN (SELECT photo_id FROM photo) AND disk_id IN (SELECT disk_id FROM disk)),
att AS (SELECT DISTINCT ram_id, disk_id FROM ram_on_disk
        WHERE ram_id IN (SELECT ram_id FROM ram) AND disk_id IN (SELECT disk_id FROM disk))
SELECT seq, call,
  CASE
    WHEN reason = 'null_argument' THEN 'not_null'
    WHEN reason = 'bad_value' THEN 'check'
    WHEN call = 'delete_photo' AND NOT EXISTS (SELECT 1 FROM photo p WHERE p.photo_id = r.photo.photo_id) THEN 'foreign_key'
    WHEN call = 'delete_disk' AND NOT EXISTS (SELECT 1 FROM disk d WHERE d.disk_id = r.disk_id) THEN 'foreign_key'
    WHEN call = 'delete_ram' AND NOT EXISTS (SELECT 1 FROM ram x WHERE x.ram_id = r.ram_id) THEN 'foreign_key'
    WHEN call IN ('add_photo_to_disk', 'remove_photo_from_disk')
         AND (NOT EXISTS (SELECT 1 FROM photo p WHERE p.photo_id = r.photo.photo_id)
              OR NOT EXISTS (SELECT 1 FROM disk d WHERE d.disk_id = r.disk_id)) THEN 'foreign_key'
    WHEN call = 'remove_photo_from_disk'
         AND NOT EXISTS (SELECT 1 FROM pl WHERE pl.photo_id = r.photo.photo_id AND pl.disk_id = r.disk_id) THEN 'foreign_key'
    WHEN call IN ('add_ram_to_disk', 'remove_ram_from_disk')
         AND (NOT EXISTS (SELECT 1 FROM ram x WHERE x.ram_id = r.ram_id)
              OR NOT EXISTS (SELECT 1 FROM disk d WHERE d.disk_id = r.disk_id)) THEN 'foreign_key'
    WHEN call = 'remove_ram_from_disk'
         AND NOT EXISTS (SELECT 1 FROM att WHERE att.ram_id = r.ram_id AND att.disk_id = r.disk_id) THEN 'foreign_key'
    WHEN call = 'add_photo' AND EXISTS (SELECT 1 FROM photo p WHERE p.photo_id = r.photo.photo_id) THEN 'unique'
    WHEN call = 'add_disk' AND EXISTS (SELECT 1 FROM disk d WHERE d.disk_id = r.disk.disk_id) THEN 'unique'
    WHEN call = 'add_ram' AND EXISTS (SELECT 1 FROM ram x WHERE x.ram_id = r.ram.ram_id) THEN 'unique'
    WHEN call = 'add_disk_and_photo' AND (EXISTS (SELECT 1 FROM photo p WHERE p.photo_id = r.photo.photo_id)
                                          OR EXISTS (SELECT 1 FROM disk d WHERE d.disk_id = r.disk.disk_id)) THEN 'unique'
    WHEN call = 'add_photo_to_disk'
         AND EXISTS (SELECT 1 FROM pl WHERE pl.photo_id = r.photo.photo_id AND pl.disk_id = r.disk_id) THEN 'unique'
    WHEN call = 'add_ram_to_disk'
         AND EXISTS (SELECT 1 FROM att WHERE att.ram_id = r.ram_id AND att.disk_id = r.disk_id) THEN 'unique'
    WHEN call = 'add_photo_to_disk'
         AND (SELECT p.disk_size_needed FROM photo p WHERE p.photo_id = r.photo.photo_id)
             > (SELECT d.free_space FROM disk d WHERE d.disk_id = r.disk_id) THEN 'capacity'
  END AS violation
FROM r
