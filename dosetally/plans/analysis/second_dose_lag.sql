WITH curves AS (
    SELECT area_id, dose_date,
        (sum(sum(greatest(first_doses, 0))) OVER so_far)::BIGINT AS running_first,
        (sum(sum(greatest(second_doses, 0))) OVER so_far)::BIGINT AS running_second
    FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL
    GROUP BY area_id, dose_date
    WINDOW so_far AS (PARTITION BY area_id ORDER BY dose_date)
)
SELECT *, running_first - running_second AS backlog,
    CASE WHEN running_second > 0 AND running_first >= running_second THEN dose_date - (
        SELECT min(e.dose_date)
        FROM curves e
        WHERE e.area_id = c.area_id AND e.running_first >= c.running_second
    ) END::INTEGER AS lag_days
FROM curves c
