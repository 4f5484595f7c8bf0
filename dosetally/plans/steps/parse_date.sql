SELECT file_name, line_no, f[1] AS dose_date_text,
    CASE WHEN f[1][:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND f[1][:4] <> '0000'
        THEN try_cast(f[1][:10] AS DATE) END AS dose_date
FROM (SELECT *, string_split(line_text, ',') AS f FROM summary_lines)
