SELECT area_id, age_group, count(*) AS estimated_rows
FROM dose_detail
WHERE area_id IS NOT NULL AND age_group IS NOT NULL
GROUP BY 1, 2
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
