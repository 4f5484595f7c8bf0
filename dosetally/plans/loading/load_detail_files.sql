WITH detail_fields AS (
    SELECT file_name, line_no, line_text, string_split(line_text, ',') AS f
    FROM detail_lines
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), typed AS (
    SELECT file_name, f,
        CASE WHEN f[1][:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND f[1][:4] <> '0000'
            THEN try_cast(f[1][:10] AS DATE) END AS dose_date,
        [CASE WHEN x SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(x AS BIGINT) END FOR x IN f] AS n
    FROM detail_fields
)
SELECT file_name, dose_date, n[3] AS area_id, f[2] AS vaccine, f[4] AS age_group, n[5] AS male,
    n[6] AS female, n[7] AS first_doses, n[8] AS second_doses, n[9] AS single_doses,
    f[13] AS region_name
FROM typed
WHERE len(f) >= 13 AND dose_date IS NOT NULL AND n[3] IS NOT NULL AND list_count(n[5:9]) = 5
