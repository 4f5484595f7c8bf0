WITH known AS (
    SELECT *, received_at::DATE - dose_date AS delay
    FROM dose_summary
    WHERE received_at < TIMESTAMP '2021-07-01' AND total > 0
        AND region_name IS NOT NULL AND dose_date IS NOT NULL
), june AS (
    SELECT region_name, dose_date, sum(total)::BIGINT AS reported_total
    FROM known
    WHERE dose_date BETWEEN DATE '2021-06-01' AND DATE '2021-06-30'
    GROUP BY ALL
), shares AS (
    SELECT *, (
        SELECT sum(CASE WHEN delay <= DATE '2021-06-30' - june.dose_date THEN total ELSE 0 END)
            / sum(total)
        FROM known
        WHERE known.dose_date < DATE '2021-05-01'
    ) AS completeness
    FROM june
)
SELECT *, reported_total / nullif(completeness, 0) AS estimated_total FROM shares
