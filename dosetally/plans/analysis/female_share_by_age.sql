WITH sums AS (
    SELECT date_trunc('month', dose_date)::DATE AS month_start, age_group, region_name,
        sum(female)::BIGINT AS female, sum(male)::BIGINT AS male
    FROM dose_detail
    WHERE dose_date IS NOT NULL AND age_group IS NOT NULL AND region_name IS NOT NULL
        AND male IS NOT NULL AND female IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN female + male > 0 THEN female / (female + male) END AS female_share,
    CASE WHEN sum(female + male) OVER everywhere > 0
        THEN sum(female) OVER everywhere / sum(female + male) OVER everywhere END AS overall_share
FROM sums
WINDOW everywhere AS (PARTITION BY month_start, age_group)
