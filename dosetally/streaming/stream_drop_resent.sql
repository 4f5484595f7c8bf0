SELECT DISTINCT * EXCLUDE (received_at) FROM dose_summary
