WITH arrivals AS (
    SELECT update_id, area_id, dose_date, received_at,
        coalesce(total, 0) AS total, coalesce(first_doses, 0) AS first_doses
    FROM (FROM dose_summary UNION ALL BY NAME FROM summary_updates)
), figures AS (
    SELECT area_id, dose_date, valid_from,
        coalesce(arg_max(total, update_id), sum(total))::BIGINT AS total,
        coalesce(arg_max(first_doses, update_id), sum(first_doses))::BIGINT AS first_doses
    FROM (SELECT DISTINCT area_id, dose_date, received_at AS valid_from FROM arrivals)
    JOIN arrivals USING (area_id, dose_date)
    WHERE received_at <= valid_from
    GROUP BY area_id, dose_date, valid_from
), changes AS (
    SELECT * FROM figures
    QUALIFY [total, first_doses] IS DISTINCT FROM
        lag([total, first_doses]) OVER (PARTITION BY area_id, dose_date ORDER BY valid_from)
)
SELECT area_id, dose_date, row_number() OVER day AS version_no, valid_from,
    lead(valid_from) OVER day AS valid_to, total, first_doses
FROM changes
WINDOW day AS (PARTITION BY area_id, dose_date ORDER BY valid_from)
