SELECT fact_table, key_column, dimension, dim_duplicate_keys, null_keys, orphan_rows,
       dim_duplicate_keys = 0 AND null_keys = 0 AND orphan_rows = 0 AS passed
FROM (
  SELECT 'incident_fact' AS fact_table, 'location_id' AS key_column, 'location_dim' AS dimension,
         (SELECT count(*) FROM (SELECT location_id FROM location_dim GROUP BY 1 HAVING count(*) > 1)) AS dim_duplicate_keys,
         (SELECT count(*) FROM fact_incident WHERE location_id IS NULL) AS null_keys,
         (SELECT count(*) FROM fact_incident f WHERE location_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM location_dim d WHERE d.location_id = f.location_id)) AS orphan_rows
  UNION ALL
  SELECT 'incident_fact', 'code_id', 'crime_code_dim',
         (SELECT count(*) FROM (SELECT code_id FROM crime_code_dim GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM fact_incident WHERE code_id IS NULL),
         (SELECT count(*) FROM fact_incident f WHERE code_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM crime_code_dim d WHERE d.code_id = f.code_id))
  UNION ALL
  SELECT 'incident_fact', 'date_id', 'date_dim',
         (SELECT count(*) FROM (SELECT date_id FROM date_dim GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM fact_incident WHERE date_id IS NULL),
         (SELECT count(*) FROM fact_incident f WHERE date_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_id = f.date_id))
  UNION ALL
  SELECT 'unemployment_fact', 'date_id', 'date_dim',
         (SELECT count(*) FROM (SELECT date_id FROM date_dim GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM fact_unemployment WHERE date_id IS NULL),
         (SELECT count(*) FROM fact_unemployment f WHERE date_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_id = f.date_id))
  UNION ALL
  SELECT 'graduation_rate_fact', 'date_id', 'date_dim',
         (SELECT count(*) FROM (SELECT date_id FROM date_dim GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM fact_graduation WHERE date_id IS NULL),
         (SELECT count(*) FROM fact_graduation f WHERE date_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_id = f.date_id))
  UNION ALL
  SELECT 'weather_fact', 'date_id', 'date_dim',
         (SELECT count(*) FROM (SELECT date_id FROM date_dim GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM fact_weather WHERE date_id IS NULL),
         (SELECT count(*) FROM fact_weather f WHERE date_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_id = f.date_id))
)
