WITH mentions AS (
    SELECT region_name, 'summary' AS origin, total FROM dose_summary
    UNION ALL SELECT region_name, 'site', 0 FROM vaccination_sites
    UNION ALL SELECT region_name, 'population', 0 FROM region_population
    UNION ALL SELECT region_name, 'zone', 0 FROM region_zones
)
SELECT region_name,
    count(*) FILTER (origin = 'summary') AS summary_rows,
    count(*) FILTER (origin = 'site') AS site_rows,
    count(*) FILTER (origin = 'population') AS population_rows,
    count(*) FILTER (origin = 'zone') AS zone_rows,
    coalesce(sum(total), 0)::BIGINT AS total
FROM mentions
GROUP BY region_name
HAVING 0 IN (summary_rows, site_rows, zone_rows) OR population_rows <> 1
