WITH residents AS (
    SELECT region_name, max(population) AS population
    FROM region_population
    WHERE region_name IS NOT NULL AND population > 0
    GROUP BY ALL
), totals AS (
    SELECT region_name, sum(first_doses) AS doses
    FROM dose_summary
    WHERE dose_date BETWEEN DATE '2020-12-27' AND DATE '2021-06-30'
    GROUP BY ALL
), regions AS (
    SELECT zone_name, region_name, population, coalesce(doses, 0) AS doses
    FROM residents LEFT JOIN totals USING (region_name) LEFT JOIN region_zones USING (region_name)
), levels AS (
    SELECT 'region' AS level_name, * FROM regions
    UNION ALL
    SELECT 'zone', zone_name, NULL, sum(population), sum(doses) FROM regions GROUP BY zone_name
    UNION ALL
    SELECT 'all', NULL, NULL, sum(population), sum(doses) FROM regions HAVING count(*) > 0
)
SELECT level_name, zone_name, region_name, population::BIGINT AS population,
    doses::BIGINT AS first_doses,
    sign(doses) * ((20000 * abs(doses) + population) // (2 * population::HUGEINT)) / 100
        AS coverage_pct
FROM levels
