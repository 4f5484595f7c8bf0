SELECT (row_number() OVER newest_first)::INTEGER AS row_no, *
FROM dose_detail
WINDOW newest_first AS (
    ORDER BY received_at DESC, dose_date, area_id, vaccine, age_group, male, female, first_doses,
        second_doses, single_doses, region_name
)
QUALIFY row_no <= 20
