WITH winners AS (
    SELECT *
    FROM summary_updates
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, dose_date ORDER BY update_id DESC) = 1
), merged AS (
    SELECT * FROM dose_summary ANTI JOIN winners USING (area_id, dose_date)
    UNION ALL BY NAME
    SELECT * FROM winners
), both_states AS (
    SELECT region_name, dose_date, total AS was, 0 AS becomes FROM dose_summary
    UNION ALL
    SELECT region_name, dose_date, 0, total FROM merged
)
SELECT region_name, date_trunc('month', dose_date)::DATE AS month_start,
    coalesce(sum(was), 0)::BIGINT AS old_total, coalesce(sum(becomes), 0)::BIGINT AS new_total,
    new_total - old_total AS difference
FROM both_states
WHERE region_name IS NOT NULL AND dose_date IS NOT NULL
GROUP BY 1, 2
HAVING difference <> 0
