SELECT region_name, date_trunc('month', dose_date)::DATE AS month_start,
    sum(total)::BIGINT AS total
FROM dose_summary
WHERE region_name IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
ORDER BY region_name, month_start
