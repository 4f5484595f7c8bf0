WITH RECURSIVE leads_to(origin, target) AS (
    SELECT alias_name, region_name FROM region_aliases
    UNION
    SELECT origin, region_name FROM leads_to JOIN region_aliases ON alias_name = target
), chain_ends AS (
    SELECT origin AS region_name, min(target) AS end_name
    FROM leads_to
    WHERE target NOT IN (SELECT alias_name FROM region_aliases)
        OR target IN (SELECT origin FROM leads_to WHERE origin = target)
    GROUP BY ALL
), totals AS (
    SELECT region_name, coalesce(end_name, region_name) AS final_name,
        coalesce(sum(total), 0)::BIGINT AS total
    FROM dose_summary LEFT JOIN chain_ends USING (region_name)
    WHERE region_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(total) OVER (PARTITION BY final_name))::BIGINT AS final_total FROM totals
