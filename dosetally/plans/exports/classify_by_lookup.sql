SELECT dose_date, area_id, region_name, total, first_doses, zone_name
FROM dose_summary LEFT JOIN region_zones USING (region_name)
