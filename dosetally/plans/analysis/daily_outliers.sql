WITH days AS (
    SELECT area_id, dose_date, sum(total)::BIGINT AS total
    FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(total::DOUBLE) OVER (PARTITION BY area_id, last_day(dose_date)) AS month_median
    FROM days
)
SELECT *,
    median(abs(total - month_median)) OVER (PARTITION BY area_id, last_day(dose_date))
        AS month_spread
FROM centred
QUALIFY month_spread > 0 AND abs(total - month_median) > 6 * month_spread
