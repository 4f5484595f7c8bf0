SELECT region_name, dose_date, first_doses + single_doses AS begun,
    second_doses + single_doses AS completed
FROM dose_summary
