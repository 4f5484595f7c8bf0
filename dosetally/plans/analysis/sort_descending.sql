WITH days AS (
    SELECT area_id, dose_date, sum(total)::BIGINT AS total
    FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY total DESC) AS total_rank,
    row_number() OVER (ORDER BY total DESC, area_id, dose_date) AS row_no
FROM days
