WITH reports AS (
    SELECT DISTINCT area_id, dose_date, received_at
    FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL
)
SELECT r.area_id, r.dose_date, r.received_at, count(d.received_at) AS detail_rows,
    sum(coalesce(male, 0) + coalesce(female, 0))::BIGINT AS detail_total
FROM reports r
LEFT JOIN dose_detail d ON d.area_id = r.area_id AND d.dose_date = r.dose_date
    AND d.received_at BETWEEN r.received_at - INTERVAL 24 HOUR AND r.received_at + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
