WITH winners AS (
    SELECT *
    FROM summary_updates
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, dose_date ORDER BY update_id DESC) = 1
), merged AS (
    SELECT * FROM dose_summary ANTI JOIN winners USING (area_id, dose_date)
    UNION ALL BY NAME
    SELECT * FROM winners
)
SELECT * FROM merged
