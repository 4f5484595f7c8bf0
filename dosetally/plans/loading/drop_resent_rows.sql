SELECT * EXCLUDE (received_at), min(received_at) AS first_received_at, count(*) AS n_copies
FROM dose_detail
GROUP BY ALL
