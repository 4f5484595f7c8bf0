SELECT * FROM dose_detail WHERE female > 1
