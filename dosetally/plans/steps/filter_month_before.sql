SELECT * FROM dose_summary WHERE month(dose_date) <= 6
