WITH profiles AS (
    SELECT {
        'n_rows': count(*),
        'n_null': count(*) - count(COLUMNS(*)),
        'n_distinct': count(DISTINCT COLUMNS(*)),
        'min_text': min(COLUMNS(*))::VARCHAR,
        'max_text': max(COLUMNS(*))::VARCHAR
    }
    FROM (SELECT * EXCLUDE (received_at) FROM dose_detail)
)
SELECT column_name, unnest(figures)
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE figures)
