WITH totals AS (
    SELECT region_name, sum(first_doses)::BIGINT AS first_doses
    FROM dose_summary
    WHERE region_name IS NOT NULL AND first_doses IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM totals JOIN region_population USING (region_name)
