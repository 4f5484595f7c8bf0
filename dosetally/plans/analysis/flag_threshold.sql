SELECT date_trunc('month', dose_date)::DATE AS month_start, age_group, region_name,
    count(*) AS n_rows, count(*) FILTER (female > 1) AS n_flagged,
    avg(female) AS mean_all, avg(female) FILTER (female > 1) AS mean_flagged
FROM dose_detail
WHERE dose_date IS NOT NULL AND age_group IS NOT NULL AND region_name IS NOT NULL
    AND female IS NOT NULL
GROUP BY 1, 2, 3
