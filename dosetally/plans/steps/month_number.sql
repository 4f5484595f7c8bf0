SELECT area_id, dose_date, month(dose_date)::INTEGER AS month_no FROM dose_summary
