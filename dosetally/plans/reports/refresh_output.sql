WITH totals AS (
    SELECT region_name, date_trunc('month', dose_date)::DATE AS month_start, sum(total) AS total
    FROM dose_summary
    WHERE total IS NOT NULL AND dose_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
    GROUP BY ALL
), sites AS (
    SELECT region_name, count(*) AS n_sites FROM vaccination_sites GROUP BY ALL
), joined AS (
    SELECT *, n_sites * day(last_day(month_start)) AS site_days
    FROM totals JOIN sites USING (region_name)
)
SELECT monthname(month_start) AS month_name, region_name,
    ((total - (total % site_days + site_days) % site_days) // site_days)::DOUBLE AS daily_per_site
FROM joined
ORDER BY region_name, month_start
