WITH marked AS (
    SELECT *, received_at >= lag(received_at) OVER by_time + INTERVAL 72 HOUR AS after_silence
    FROM dose_summary
    WHERE area_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY area_id ORDER BY received_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_silence) OVER (PARTITION BY area_id ORDER BY received_at) AS spell_no
    FROM marked
)
SELECT area_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    count(*) AS n_rows, sum(coalesce(total, 0))::BIGINT AS total
FROM numbered
GROUP BY area_id, spell_no
