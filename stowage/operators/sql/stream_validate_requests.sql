-- Streamed validation ends with the same rows as the batch check of call arguments.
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
    END AS reason
  FROM calls
)
SELECT seq, call, reason IS NULL AS valid, reason FROM r
