WITH residents AS (
    SELECT region_name, max(population) AS population
    FROM region_population
    WHERE region_name IS NOT NULL AND population > 0
    GROUP BY ALL
), totals AS (
    SELECT region_name, sum(first_doses) AS doses
    FROM dose_summary
    WHERE first_doses IS NOT NULL AND dose_date >= DATE '2020-12-27'
    GROUP BY ALL
), scored AS (
    SELECT zone_name, region_name,
        sign(doses) * ((20000 * abs(doses) + population) // (2 * population::HUGEINT)) / 100
            AS coverage_pct
    FROM totals JOIN residents USING (region_name) LEFT JOIN region_zones USING (region_name)
)
SELECT zone_name, (row_number() OVER in_zone)::INTEGER AS place, region_name, coverage_pct
FROM scored
WINDOW in_zone AS (PARTITION BY zone_name ORDER BY coverage_pct DESC, region_name)
QUALIFY place <= 3
