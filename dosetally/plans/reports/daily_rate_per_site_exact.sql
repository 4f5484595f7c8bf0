WITH totals AS (
    SELECT region_name, date_trunc('month', dose_date)::DATE AS month_start, sum(total) AS total
    FROM dose_summary
    WHERE total IS NOT NULL AND dose_date >= DATE '2021-01-01'
    GROUP BY ALL
), sites AS (
    SELECT region_name, count(*) AS n_sites FROM vaccination_sites GROUP BY ALL
), joined AS (
    SELECT *, n_sites * day(last_day(month_start)) AS site_days
    FROM totals JOIN sites USING (region_name)
)
SELECT month_start, region_name,
    sign(total) * ((200 * abs(total) + site_days) // (2 * site_days::HUGEINT)) / 100
        AS daily_per_site
FROM joined
ORDER BY region_name, month_start
