-- One row per distinct seq with its UTC day.
SELECT DISTINCT ON (seq) seq, requested_at, call, CAST(timezone('UTC', requested_at) AS DATE) AS day
FROM change_requests ORDER BY seq
