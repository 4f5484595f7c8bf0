WITH totals AS (
    SELECT region_name, date_trunc('month', dose_date)::DATE AS month_start,
        sum(total)::BIGINT AS total
    FROM dose_summary
    WHERE region_name IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
), sites AS (
    SELECT region_name, count(*) AS n_sites FROM vaccination_sites GROUP BY ALL
)
SELECT *, (total - (total % n_sites + n_sites) % n_sites) // n_sites AS per_site
FROM totals JOIN sites USING (region_name)
