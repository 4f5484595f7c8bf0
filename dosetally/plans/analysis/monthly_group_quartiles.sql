SELECT date_trunc('month', dose_date)::DATE AS month_start, age_group, region_name,
    count(*) AS n_rows, quantile_cont(female, 0.25) AS q1, quantile_cont(female, 0.5) AS median,
    quantile_cont(female, 0.75) AS q3
FROM dose_detail
WHERE dose_date IS NOT NULL AND age_group IS NOT NULL AND region_name IS NOT NULL
    AND female IS NOT NULL
GROUP BY 1, 2, 3
