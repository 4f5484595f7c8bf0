SELECT area_id, dose_date,
    list(
        {'age_group': age_group, 'vaccine': vaccine, 'doses': {'male': male, 'female': female}}
        ORDER BY age_group NULLS FIRST, vaccine NULLS FIRST, male NULLS FIRST, female NULLS FIRST
    ) AS entries
FROM dose_detail
GROUP BY 1, 2
