SELECT * FROM dose_summary WHERE year(dose_date) = 2021
