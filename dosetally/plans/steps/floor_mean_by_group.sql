SELECT date_trunc('month', dose_date)::DATE AS month_start, age_group, region_name,
    ((sum(female) - (sum(female) % count(*) + count(*)) % count(*)) // count(*))::DOUBLE
        AS mean_value
FROM dose_detail
WHERE dose_date IS NOT NULL AND age_group IS NOT NULL AND region_name IS NOT NULL
    AND female IS NOT NULL
GROUP BY 1, 2, 3
