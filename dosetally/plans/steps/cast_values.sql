SELECT file_name, line_no,
    CASE WHEN f[3] SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(f[3] AS BIGINT) END AS total,
    total::DOUBLE AS total_double, total::VARCHAR AS total_text
FROM (SELECT *, string_split(line_text, ',') AS f FROM summary_lines)
