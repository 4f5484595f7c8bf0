WITH months AS (
    SELECT area_id, date_trunc('month', dose_date)::DATE AS month_start, sum(total)::BIGINT AS total
    FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
), sites AS (
    SELECT area_id, count(*) AS n_sites FROM vaccination_sites GROUP BY ALL
), joined AS (
    SELECT *, n_sites * day(last_day(month_start)) AS site_days
    FROM months JOIN sites USING (area_id)
)
SELECT area_id, month_start, total, n_sites,
    (total - (total % site_days + site_days) % site_days) // site_days AS daily_per_site
FROM joined
