WITH months AS (
    SELECT area_id, date_trunc('month', dose_date)::DATE AS month_start, sum(total)::BIGINT AS total
    FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
), paces AS (
    SELECT area_id, month_start, total / day(last_day(month_start)) AS daily_mean FROM months
)
SELECT m.*, p.daily_mean AS previous_mean,
    CASE WHEN p.daily_mean > 0 THEN m.daily_mean / p.daily_mean END AS pace_ratio
FROM paces m
LEFT JOIN paces p ON p.area_id = m.area_id AND last_day(p.month_start) + 1 = m.month_start
