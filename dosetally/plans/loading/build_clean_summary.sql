WITH feeds AS (
    SELECT DISTINCT * EXCLUDE (received_at), 'update' AS source_name FROM summary_updates
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at), 'summary' AS source_name FROM dose_summary
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at), 'detail' AS source_name,
        coalesce(male, 0) + coalesce(female, 0) AS total
    FROM dose_detail
), keyed AS (
    SELECT * FROM feeds WHERE area_id IS NOT NULL AND dose_date IS NOT NULL
), usual AS (
    SELECT area_id, region_name FROM keyed WHERE region_name <> ''
    GROUP BY area_id, region_name
    QUALIFY row_number() OVER (
        PARTITION BY area_id ORDER BY count(DISTINCT dose_date) DESC, region_name) = 1
), best AS (
    SELECT * EXCLUDE (region_name) FROM keyed
    QUALIFY rank() OVER (
        PARTITION BY area_id, dose_date ORDER BY source_name DESC, update_id DESC) = 1
)
SELECT area_id, dose_date, region_name, source_name,
    sum(coalesce(total, 0))::BIGINT AS total,
    sum(coalesce(male, 0))::BIGINT AS male,
    sum(coalesce(female, 0))::BIGINT AS female,
    sum(coalesce(first_doses, 0))::BIGINT AS first_doses,
    sum(coalesce(second_doses, 0))::BIGINT AS second_doses,
    sum(coalesce(single_doses, 0))::BIGINT AS single_doses
FROM best LEFT JOIN usual USING (area_id)
GROUP BY area_id, dose_date, region_name, source_name
