SELECT file_name, line_no, left(split_part(line_text, ',', 1), 10) AS day_text FROM summary_lines
