WITH days AS (
    SELECT dose_date, age_group, region_name, sum(female) AS female
    FROM dose_detail
    WHERE dose_date >= DATE '2021-01-01'
        AND age_group IS NOT NULL AND region_name IS NOT NULL AND female IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', dose_date)::DATE AS month_start, age_group, region_name,
    count(*)::INTEGER AS n_days,
    regr_slope(female, day(dose_date)) AS slope,
    regr_intercept(female, day(dose_date)) + slope * (max(day(last_day(dose_date))) + 1)
        AS predicted
FROM days
GROUP BY 1, 2, 3
HAVING count(*) >= 2
