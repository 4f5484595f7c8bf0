WITH feeds AS (
    SELECT 'summary' AS feed, 12 AS width, [1, 2, 3, 4, 5, 6, 7] AS numbers, * FROM summary_lines
    UNION ALL
    SELECT 'detail', 13, [2, 4, 5, 6, 7, 8], * FROM detail_lines
), data_lines AS (
    SELECT *, string_split(line_text, ',') AS f
    FROM feeds
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY feed, file_name))
), typed AS (
    SELECT *,
        CASE WHEN f[1][:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND f[1][:4] <> '0000'
            THEN try_cast(f[1][:10] AS DATE) END AS dose_date,
        [CASE WHEN x SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(x AS BIGINT) END FOR x IN f] AS n
    FROM data_lines
), judged AS (
    SELECT *,
        CASE WHEN len(f) < width THEN NULL
            WHEN dose_date IS NULL THEN 0
            ELSE list_min([i FOR i IN numbers IF n[i + 1] IS NULL]) END AS field_no
    FROM typed
)
SELECT feed, file_name, line_no,
    CASE WHEN field_no IS NULL THEN 'too_few_fields'
        WHEN field_no = 0 THEN 'bad_date'
        ELSE 'bad_number' END AS reason,
    field_no, line_text
FROM judged
WHERE len(f) < width OR field_no IS NOT NULL
