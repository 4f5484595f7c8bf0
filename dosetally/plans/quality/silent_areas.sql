WITH plausible AS (
    SELECT DISTINCT area_id, dose_date FROM dose_summary
    WHERE area_id IS NOT NULL AND dose_date <= received_at::DATE
), senders AS (
    SELECT dose_date, count(*) AS n, max(count(*)) OVER () AS most FROM plausible GROUP BY dose_date
), latest AS (
    SELECT max(dose_date) AS today FROM senders WHERE n >= greatest(most / 4, least(most, 2))
)
SELECT area_id, max(dose_date) AS last_reported, (today - max(dose_date))::INTEGER AS silent_days
FROM plausible JOIN latest ON dose_date <= today
GROUP BY area_id, today
HAVING silent_days >= 3
