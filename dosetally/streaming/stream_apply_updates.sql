SELECT area_id, dose_date, update_id, total, first_doses, region_name,
    count(DISTINCT update_id) OVER (PARTITION BY area_id, dose_date) AS n_updates
FROM summary_updates
WHERE area_id IS NOT NULL AND dose_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, dose_date ORDER BY update_id DESC) = 1
