WITH feeds AS (
    SELECT 'summary' AS feed, * FROM summary_lines
    UNION ALL SELECT 'detail', * FROM detail_lines
    UNION ALL SELECT 'site', * FROM site_lines
    UNION ALL SELECT 'population', * FROM population_lines
), headed AS (
    SELECT *, arg_min(line_text, line_no) OVER (PARTITION BY feed, file_name) AS header_text
    FROM feeds
), measured AS (
    SELECT *, line_text NOT IN ('', header_text) AS is_data,
        len(string_split(line_text, ',')) AS width,
        len(string_split(header_text, ','))::INTEGER AS header_width
    FROM headed
)
SELECT feed, file_name, header_width,
    count(*) AS n_lines,
    count(*) FILTER (line_text = '') AS blank_lines,
    count(*) FILTER (line_text <> '' AND line_text = header_text) AS header_lines,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND width < header_width) AS narrow_lines,
    count(*) FILTER (is_data AND width > header_width) AS wide_lines,
    count(*) FILTER (is_data) - count(DISTINCT line_text) FILTER (is_data) AS repeated_lines
FROM measured
GROUP BY 1, 2, 3
