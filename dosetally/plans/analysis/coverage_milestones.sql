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
), running AS (
    SELECT *, sum(first_doses) OVER (PARTITION BY region_name ORDER BY dose_date) AS so_far
    FROM doses
), reached AS (
    SELECT region_name, level_pct, (
        SELECT min(dose_date)
        FROM running r
        WHERE r.region_name = g.region_name AND 100 * so_far >= level_pct * population::HUGEINT
    ) AS reached_on
    FROM (SELECT *, unnest([10, 25, 50, 70]) AS level_pct FROM residents) g
)
SELECT *, (reached_on - min(reached_on) OVER (PARTITION BY level_pct))::INTEGER AS days_behind
FROM reached
