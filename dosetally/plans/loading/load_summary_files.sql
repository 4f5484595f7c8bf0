WITH summary_fields AS (
    SELECT file_name, line_no, line_text, string_split(line_text, ',') AS f
    FROM summary_lines
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), typed AS (
    SELECT f,
        CASE WHEN f[1][:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND f[1][:4] <> '0000'
            THEN try_cast(f[1][:10] AS DATE) END AS dose_date,
        [CASE WHEN x SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(x AS BIGINT) END FOR x IN f] AS n
    FROM summary_fields
)
SELECT dose_date, n[2] AS area_id, n[3] AS total, n[4] AS male, n[5] AS female,
    n[6] AS first_doses, n[7] AS second_doses, n[8] AS single_doses, f[12] AS region_name
FROM typed
WHERE len(f) >= 12 AND dose_date IS NOT NULL AND list_count(n[2:8]) = 7
