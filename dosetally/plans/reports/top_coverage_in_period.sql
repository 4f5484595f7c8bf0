WITH totals AS (
    SELECT coalesce(a.region_name, s.region_name) AS region_name, sum(first_doses) AS doses
    FROM dose_summary s LEFT JOIN region_aliases a ON a.alias_name = s.region_name
    WHERE first_doses IS NOT NULL AND dose_date BETWEEN DATE '2020-12-27' AND DATE '2021-06-30'
    GROUP BY 1
), listed AS (
    SELECT coalesce(a.region_name, p.region_name) AS region_name, population
    FROM region_population p LEFT JOIN region_aliases a ON a.alias_name = p.region_name
    WHERE population > 0
)
SELECT zone_name, region_name,
    sign(doses) * ((20000 * abs(doses) + population) // (2 * population::HUGEINT)) / 100
        AS coverage_pct
FROM totals JOIN listed USING (region_name) LEFT JOIN region_zones USING (region_name)
QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY coverage_pct DESC, region_name) <= 3
ORDER BY zone_name NULLS LAST, coverage_pct DESC, region_name
