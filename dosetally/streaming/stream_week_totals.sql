WITH in_weeks AS (
    SELECT region_name, total, received_at::DATE - dose_date > 3 AS is_late,
        dose_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS week_start
    FROM dose_summary
    WHERE dose_date IS NOT NULL AND region_name IS NOT NULL AND total IS NOT NULL
)
SELECT region_name, week_start,
    count(*) FILTER (NOT is_late) AS n_rows,
    coalesce(sum(total) FILTER (NOT is_late), 0)::BIGINT AS total,
    count(*) FILTER (is_late) AS late_rows,
    coalesce(sum(total) FILTER (is_late), 0)::BIGINT AS late_total
FROM in_weeks
GROUP BY 1, 2
