SELECT file_name, line_no, f[1] AS dose_date_text, f[3] AS total_text, f[12] AS region_name_text
FROM (SELECT *, string_split(line_text, ',') AS f FROM summary_lines)
