-- DuckDB's levenshtein counts bytes, so each pair is first respelt with one byte per code point.
WITH unknown_names AS (
    SELECT region_name, count(*) AS n_rows
    FROM dose_detail
    WHERE region_name IS NOT NULL
        AND region_name NOT IN (SELECT region_name FROM region_zones)
        AND region_name NOT IN (SELECT alias_name FROM region_aliases)
    GROUP BY ALL
), spelt AS (
    SELECT region_name, regexp_extract_all(lower(trim(region_name, ' ')), '(?s).') AS seen
    FROM unknown_names
), listed AS (
    SELECT region_name AS suggested_name,
        regexp_extract_all(lower(trim(region_name, ' ')), '(?s).') AS meant
    FROM region_zones
), compared AS (
    SELECT region_name, suggested_name, levenshtein(
        concat(array_to_string([chr(coalesce(list_position(meant, c), 127)) FOR c IN seen], '')),
        concat(array_to_string([chr(list_position(meant, c)) FOR c IN meant], ''))
    )::INTEGER AS distance
    FROM spelt JOIN listed ON len(seen) - len(meant) BETWEEN -2 AND 2
), nearest AS (
    SELECT *
    FROM compared
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY distance, suggested_name) = 1
)
SELECT * FROM unknown_names LEFT JOIN nearest USING (region_name)
