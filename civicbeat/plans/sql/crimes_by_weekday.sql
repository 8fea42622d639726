SELECT week_day, day_name, count(*) AS crime_count, count(DISTINCT full_date) AS active_days,
       count(*) / count(DISTINCT full_date) AS avg_per_active_day
FROM model_rows WHERE code_id IS NOT NULL GROUP BY week_day, day_name
