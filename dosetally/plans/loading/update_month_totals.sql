SELECT area_id, date_trunc('month', dose_date)::DATE AS month_start, sum(total)::BIGINT AS total,
    count(*) AS n_rows, max(received_at) AS last_received_at
FROM dose_summary
WHERE area_id IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
