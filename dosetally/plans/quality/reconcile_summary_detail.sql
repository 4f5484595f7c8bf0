WITH summary AS (
    SELECT area_id, dose_date, sum(coalesce(total, 0))::BIGINT AS summary_total
    FROM dose_summary
    GROUP BY ALL
), detail AS (
    SELECT area_id, dose_date, sum(coalesce(male, 0) + coalesce(female, 0))::BIGINT AS detail_total
    FROM dose_detail
    GROUP BY ALL
)
SELECT area_id, dose_date, summary_total, detail_total,
    coalesce(summary_total, 0) - coalesce(detail_total, 0) AS difference,
    CASE WHEN detail_total IS NULL THEN 'summary_only'
        WHEN summary_total IS NULL THEN 'detail_only'
        ELSE 'different' END AS finding
FROM summary FULL JOIN detail USING (area_id, dose_date)
WHERE area_id IS NOT NULL AND dose_date IS NOT NULL AND summary_total IS DISTINCT FROM detail_total
