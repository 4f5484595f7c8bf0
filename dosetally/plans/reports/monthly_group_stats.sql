WITH detail_fields AS (
    SELECT file_name, line_no, line_text, string_split(line_text, ',') AS f
    FROM detail_lines
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), doses AS (
    SELECT
        CASE WHEN f[1][:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND f[1][:4] <> '0000'
            THEN try_cast(f[1][:10] AS DATE) END AS dose_date,
        f[4] AS age_group,
        CASE WHEN f[6] SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(f[6] AS BIGINT) END AS female,
        f[13] AS region_name
    FROM detail_fields
    WHERE len(f) >= 13
)
SELECT monthname(dose_date) AS month_name, age_group, region_name,
    min(female) AS min_value, max(female) AS max_value,
    (sum(female) // count(*))::DOUBLE AS mean_value
FROM doses
WHERE female > 1 AND dose_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
GROUP BY 1, 2, 3
ORDER BY region_name, min(month(dose_date)), age_group
