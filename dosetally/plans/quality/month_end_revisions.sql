SELECT region_name, date_trunc('month', dose_date)::DATE AS month_start, days_waited,
    coalesce(sum(total) FILTER (received_at::DATE <= last_day(dose_date) + days_waited), 0)::BIGINT
        AS known_total,
    sum(total)::BIGINT AS final_total,
    CASE WHEN final_total > 0 THEN known_total / final_total END AS known_share
FROM (SELECT *, unnest([1, 7, 30]) AS days_waited FROM dose_summary)
WHERE region_name IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
GROUP BY 1, 2, 3
