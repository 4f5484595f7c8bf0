WITH summary_fields AS (
    SELECT file_name, line_no, line_text, string_split(line_text, ',') AS f
    FROM summary_lines
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), site_fields AS (
    SELECT file_name, line_no, line_text, string_split(line_text, ',') AS f
    FROM site_lines
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), doses AS (
    SELECT
        CASE WHEN f[1][:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND f[1][:4] <> '0000'
            THEN try_cast(f[1][:10] AS DATE) END AS dose_date,
        CASE WHEN f[3] SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(f[3] AS BIGINT) END AS total,
        f[12] AS region_name
    FROM summary_fields
    WHERE len(f) >= 12
), totals AS (
    SELECT region_name, date_trunc('month', dose_date)::DATE AS month_start, sum(total) AS total
    FROM doses
    WHERE total IS NOT NULL AND dose_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
    GROUP BY ALL
), sites AS (
    SELECT f[7] AS region_name, count(*) AS n_sites FROM site_fields WHERE len(f) >= 7 GROUP BY ALL
), joined AS (
    SELECT *, n_sites * day(last_day(month_start)) AS site_days
    FROM totals JOIN sites USING (region_name)
)
SELECT monthname(month_start) AS month_name, region_name,
    ((total - (total % site_days + site_days) % site_days) // site_days)::DOUBLE AS daily_per_site
FROM joined
ORDER BY region_name, month_start
