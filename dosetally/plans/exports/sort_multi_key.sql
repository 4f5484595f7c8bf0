SELECT row_number() OVER in_order AS row_no,
    region_name, dose_date, age_group, area_id, vaccine, male, female
FROM dose_detail
WINDOW in_order AS (ORDER BY region_name, dose_date, age_group, area_id, vaccine, male, female)
