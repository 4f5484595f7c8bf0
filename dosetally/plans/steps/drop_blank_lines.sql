SELECT * FROM summary_lines WHERE line_text <> ''
UNION ALL
SELECT * FROM population_lines WHERE line_text <> ''
