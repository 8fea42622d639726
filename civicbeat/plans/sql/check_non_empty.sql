SELECT 'incidents' AS feed, count(*) AS row_count, count(*) = 0 AS is_empty FROM extract_incidents
UNION ALL SELECT 'weather', count(*), count(*) = 0 FROM extract_weather
UNION ALL SELECT 'unemployment', count(*), count(*) = 0 FROM extract_unemployment
UNION ALL SELECT 'graduation', count(*), count(*) = 0 FROM extract_graduation
