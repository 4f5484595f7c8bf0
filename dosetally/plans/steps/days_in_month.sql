SELECT area_id, dose_date, day(last_day(dose_date))::INTEGER AS month_days FROM dose_summary
