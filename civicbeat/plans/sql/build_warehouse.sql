SELECT 'date_dim' AS table_name, (SELECT count(*) FROM date_dim) AS row_count
UNION ALL SELECT 'crime_code_dim', (SELECT count(*) FROM crime_code_dim)
UNION ALL SELECT 'location_dim', (SELECT count(*) FROM location_dim)
UNION ALL SELECT 'incident_fact', (SELECT count(*) FROM fact_incident)
UNION ALL SELECT 'unemployment_fact', (SELECT count(*) FROM fact_unemployment)
UNION ALL SELECT 'graduation_rate_fact', (SELECT count(*) FROM fact_graduation)
UNION ALL SELECT 'weather_fact', (SELECT count(*) FROM fact_weather)
