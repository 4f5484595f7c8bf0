SELECT * FROM dose_detail WHERE age_group IN ('80-89', '80+', '90+')
