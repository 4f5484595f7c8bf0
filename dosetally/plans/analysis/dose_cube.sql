SELECT grouping(month_start, region_name, age_group, vaccine)::INTEGER AS grouping_mask,
    month_start, region_name, age_group, vaccine, count(*) AS n_rows,
    coalesce(sum(female), 0)::BIGINT AS female,
    coalesce(sum(first_doses), 0)::BIGINT AS first_doses,
    coalesce(sum(second_doses), 0)::BIGINT AS second_doses
FROM (SELECT *, date_trunc('month', dose_date)::DATE AS month_start FROM dose_detail)
GROUP BY CUBE (month_start, region_name, age_group, vaccine)
HAVING count(*) > 0
