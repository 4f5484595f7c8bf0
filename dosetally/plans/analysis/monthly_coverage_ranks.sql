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
    SELECT *,
        unnest((SELECT list(DISTINCT date_trunc('month', dose_date)::DATE) FROM doses))
            AS month_start
    FROM residents LEFT JOIN region_zones USING (region_name)
), running AS (
    SELECT *, (
        SELECT coalesce(sum(first_doses), 0)
        FROM doses d
        WHERE d.region_name = g.region_name AND dose_date <= last_day(month_start)
    ) AS so_far
    FROM grid g
), scored AS (
    SELECT month_start, zone_name, region_name,
        sign(so_far) * ((20000 * abs(so_far) + population) // (2 * population::HUGEINT)) / 100
            AS coverage_pct
    FROM running
), placed AS (
    SELECT *, (row_number() OVER in_zone)::INTEGER AS place
    FROM scored
    WINDOW in_zone AS (PARTITION BY zone_name, month_start ORDER BY coverage_pct DESC, region_name)
)
SELECT *, lag(place) OVER (PARTITION BY region_name ORDER BY month_start) - place AS places_gained
FROM placed
