SELECT *
FROM summary_lines
QUALIFY line_text <> arg_min(line_text, line_no) OVER (PARTITION BY file_name)
