WITH days AS (
    SELECT area_id, dose_date, sum(total)::BIGINT AS total
    FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
)
SELECT d.area_id, d.dose_date, d.total, count(*)::INTEGER AS days_reported,
    sum(w.total) / 7 AS week_mean
FROM days d
JOIN days w ON w.area_id = d.area_id AND d.dose_date - w.dose_date BETWEEN 0 AND 6
GROUP BY 1, 2, 3
