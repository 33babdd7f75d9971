-- Calls per UTC hour of request time and call kind.
SELECT CAST(date_trunc('hour', timezone('UTC', requested_at)) AS TIMESTAMP) AS window_start, call, COUNT(*) AS n_calls
FROM (SELECT DISTINCT ON (seq) * FROM change_requests ORDER BY seq)
GROUP BY 1, 2
