SELECT region_name, age_group, (row_number() OVER in_group)::INTEGER AS place,
    female, dose_date, area_id, vaccine
FROM dose_detail
WHERE female IS NOT NULL
WINDOW in_group AS (
    PARTITION BY region_name, age_group ORDER BY female DESC, dose_date, area_id, vaccine
)
QUALIFY place <= 3
