-- Stored and requested values that break the eight range checks.
WITH calls AS (SELECT DISTINCT ON (seq) * FROM change_requests ORDER BY seq)
SELECT 'photo' AS source, photo_id AS row_key, 'photo_id' AS column_name, photo_id AS value FROM photo WHERE photo_id <= 0
UNION ALL SELECT 'photo', photo_id, 'disk_size_needed', disk_size_needed FROM photo WHERE disk_size_needed < 0
UNION ALL SELECT 'disk', disk_id, 'disk_id', disk_id FROM disk WHERE disk_id <= 0
UNION ALL SELECT 'disk', disk_id, 'speed', speed FROM disk WHERE speed <= 0
UNION ALL SELECT 'disk', disk_id, 'free_space', free_space FROM disk WHERE free_space < 0
UNION ALL SELECT 'disk', disk_id, 'cost_per_byte', cost_per_byte FROM disk WHERE cost_per_byte <= 0
UNION ALL SELECT 'ram', ram_id, 'ram_id', ram_id FROM ram WHERE ram_id <= 0
UNION ALL SELECT 'ram', ram_id, 'size', size FROM ram WHERE size <= 0
UNION ALL SELECT 'change_requests', seq, 'photo.photo_id', photo.photo_id FROM calls WHERE photo.photo_id <= 0
UNION ALL SELECT 'change_requests', seq, 'photo.disk_size_needed', photo.disk_size_needed FROM calls WHERE photo.disk_size_needed < 0
UNION ALL SELECT 'change_requests', seq, 'disk.disk_id', disk.disk_id FROM calls WHERE disk.disk_id <= 0
UNION ALL SELECT 'change_requests', seq, 'disk.speed', disk.speed FROM calls WHERE disk.speed <= 0
UNION ALL SELECT 'change_requests', seq, 'disk.free_space', disk.free_space FROM calls WHERE disk.free_space < 0
UNION ALL SELECT 'change_requests', seq, 'disk.cost_per_byte', disk.cost_per_byte FROM calls WHERE disk.cost_per_byte <= 0
UNION ALL SELECT 'change_requests', seq, 'ram.ram_id', ram.ram_id FROM calls WHERE ram.ram_id <= 0
UNION ALL SELECT 'change_requests', seq, 'ram.size', ram.size FROM calls WHERE ram.size <= 0
UNION ALL SELECT 'change_requests', seq, 'disk_id', disk_id FROM calls WHERE disk_id <= 0
UNION ALL SELECT 'change_requests', seq, 'ram_id', ram_id FROM calls WHERE ram_id <= 0
