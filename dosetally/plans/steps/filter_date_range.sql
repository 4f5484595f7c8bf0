SELECT * FROM dose_summary WHERE year(dose_date) = 2021 AND month(dose_date) <= 6
