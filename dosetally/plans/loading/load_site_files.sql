WITH data_lines AS (
    SELECT line_text || ',' AS closed
    FROM site_lines
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), site_fields AS (
    SELECT [
        CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
        FOR x IN regexp_extract_all(closed, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM data_lines
    WHERE regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)+')
)
SELECT f[1] AS area_code, f[2] AS site_name, f[3] AS site_type, f[7] AS region_name
FROM site_fields
WHERE len(f) >= 7
