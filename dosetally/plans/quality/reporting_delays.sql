WITH reports AS (
    SELECT region_name, date_trunc('month', dose_date)::DATE AS month_start,
        (min(received_at)::DATE - dose_date)::INTEGER AS delay
    FROM dose_summary
    WHERE region_name IS NOT NULL AND area_id IS NOT NULL AND dose_date IS NOT NULL
    GROUP BY region_name, area_id, dose_date
), covered AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY region_name, month_start ORDER BY delay)
        >= 95 * count(*) OVER (PARTITION BY region_name, month_start) AS covers_95
    FROM reports
)
SELECT region_name, month_start, count(*) AS n_reports, count(*) FILTER (delay > 1) AS n_late,
    avg(delay) AS mean_delay, min(delay) FILTER (covers_95) AS p95_delay, max(delay) AS max_delay
FROM covered
GROUP BY 1, 2
