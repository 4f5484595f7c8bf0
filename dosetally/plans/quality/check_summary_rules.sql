SELECT dose_date, area_id, region_name, total, received_at,
    concat_ws(',',
        CASE WHEN dose_date IS NULL OR area_id IS NULL OR coalesce(region_name, '') = ''
            OR list_count([total, male, female, first_doses, second_doses, single_doses]) < 6
            THEN 'missing_value' END,
        CASE WHEN least(total, male, female, first_doses, second_doses, single_doses) < 0
            THEN 'negative_count' END,
        CASE WHEN male::HUGEINT + female <> total THEN 'sex_sum' END,
        CASE WHEN first_doses::HUGEINT + second_doses + single_doses <> total THEN 'dose_sum' END,
        CASE WHEN dose_date > received_at::DATE THEN 'future_date' END
    ) AS broken_rules
FROM dose_summary
WHERE broken_rules <> ''
