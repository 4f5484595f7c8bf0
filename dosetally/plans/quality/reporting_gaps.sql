WITH calendar AS (
    SELECT area_id,
        unnest(generate_series(min(dose_date), max(dose_date), INTERVAL 1 DAY))::DATE AS dose_date
    FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date IS NOT NULL
    GROUP BY area_id
), unreported AS (
    SELECT *,
        dose_date - (row_number() OVER (PARTITION BY area_id ORDER BY dose_date))::INTEGER AS run
    FROM calendar ANTI JOIN dose_summary USING (area_id, dose_date)
)
SELECT area_id, min(dose_date) AS gap_start, max(dose_date) AS gap_end,
    count(*)::INTEGER AS gap_days
FROM unreported
GROUP BY area_id, run
