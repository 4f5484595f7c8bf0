SELECT area_id, dose_date, monthname(dose_date) AS month_name FROM dose_summary
