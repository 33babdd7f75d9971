-- Calls per targeted disk and UTC day.
SELECT COALESCE(disk_id, disk.disk_id) AS disk_id, CAST(timezone('UTC', requested_at) AS DATE) AS day,
       COUNT(*) AS n_calls, COUNT(*) FILTER (WHERE call = 'add_photo_to_disk') AS n_placements
FROM (SELECT DISTINCT ON (seq) * FROM change_requests ORDER BY seq)
WHERE COALESCE(disk_id, disk.disk_id) IS NOT NULL
GROUP BY 1, 2
