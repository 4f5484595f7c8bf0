SELECT
    CASE WHEN age_group IN ('12-19', '20-29', '30-39') THEN 'under 40'
        WHEN age_group IN ('40-49', '50-59') THEN '40 to 59'
        WHEN age_group IN ('60-69', '70-79') THEN '60 to 79'
        WHEN age_group IN ('80-89', '80+', '90+') THEN '80 and over' END AS age_band,
    sum(female)::BIGINT AS female
FROM dose_detail
WHERE age_group IS NOT NULL AND female IS NOT NULL
GROUP BY ALL
