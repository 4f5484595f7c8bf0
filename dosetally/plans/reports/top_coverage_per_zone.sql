WITH summary_fields AS (
    SELECT file_name, line_no, line_text, string_split(line_text, ',') AS f
    FROM summary_lines
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), population_fields AS (
    SELECT file_name, line_no, line_text, string_split(line_text, ',') AS f
    FROM population_lines
    QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), doses AS (
    SELECT
        CASE WHEN f[1][:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND f[1][:4] <> '0000'
            THEN try_cast(f[1][:10] AS DATE) END AS dose_date,
        CASE WHEN f[6] SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(f[6] AS BIGINT) END AS doses,
        f[12] AS region_name
    FROM summary_fields
    WHERE len(f) >= 12
), totals AS (
    SELECT region_name, sum(doses) AS doses
    FROM doses
    WHERE doses IS NOT NULL AND month(dose_date) <= 6
    GROUP BY ALL
), listed AS (
    SELECT f[1] AS region_name,
        CASE WHEN f[2] SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(f[2] AS BIGINT) END AS population
    FROM population_fields
), scored AS (
    SELECT zone_name, region_name,
        sign(doses) * ((20000 * abs(doses) + population) // (2 * population::HUGEINT)) AS score
    FROM totals JOIN listed USING (region_name) LEFT JOIN region_zones USING (region_name)
    WHERE population > 0
)
SELECT zone_name, region_name,
    regexp_replace((score::DECIMAL(35, 0) * 0.01)::VARCHAR, '0$', '') || '%' AS coverage
FROM scored
QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY score DESC, region_name) <= 3
ORDER BY zone_name NULLS LAST, score DESC, region_name
