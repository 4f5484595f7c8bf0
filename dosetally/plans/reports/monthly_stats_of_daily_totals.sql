WITH days AS (
    SELECT dose_date, age_group, region_name, sum(female) AS female
    FROM dose_detail
    WHERE dose_date >= DATE '2021-01-01'
        AND age_group IS NOT NULL AND region_name IS NOT NULL AND female IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', dose_date)::DATE AS month_start, age_group, region_name,
    min(female)::BIGINT AS min_value, max(female)::BIGINT AS max_value,
    sign(sum(female)) * ((20 * abs(sum(female)) + count(*)) // (2 * count(*))) / 10 AS mean_value
FROM days
GROUP BY 1, 2, 3
HAVING count(*) >= 2
ORDER BY region_name, month_start, age_group
