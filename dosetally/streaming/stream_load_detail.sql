WITH typed AS (
    SELECT file_name,
        CASE WHEN f[1][:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND f[1][:4] <> '0000'
            THEN try_cast(f[1][:10] AS DATE) END AS dose_date,
        f[4] AS age_group,
        CASE WHEN f[6] SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(f[6] AS BIGINT) END AS female,
        f[13] AS region_name
    FROM (SELECT file_name, string_split(line_text, ',') AS f FROM detail_lines)
    WHERE len(f) >= 13
)
SELECT * FROM typed WHERE dose_date IS NOT NULL AND female IS NOT NULL
