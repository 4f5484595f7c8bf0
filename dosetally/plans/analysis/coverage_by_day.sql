WITH residents AS (
    SELECT region_name, max(population) AS population
    FROM region_population
    WHERE region_name IS NOT NULL AND population > 0
    GROUP BY ALL
), doses AS (
    SELECT region_name, dose_date, sum(first_doses) AS first_doses
    FROM dose_summary
    WHERE dose_date IS NOT NULL AND region_name IS NOT NULL AND first_doses IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT dose_date) FROM doses)) AS dose_date FROM residents
), running AS (
    SELECT region_name, dose_date, population, coalesce(first_doses, 0)::BIGINT AS day_doses,
        (sum(day_doses) OVER (PARTITION BY region_name ORDER BY dose_date))::BIGINT AS running_doses
    FROM grid LEFT JOIN doses USING (region_name, dose_date)
)
SELECT region_name, dose_date, day_doses AS first_doses, running_doses,
    100 * running_doses::HUGEINT / population AS coverage_pct
FROM running
