SELECT 'unique_key' AS column_name, count(DISTINCT unique_key) AS unique_values_count FROM incident_records
UNION ALL SELECT 'case_number' AS column_name, count(DISTINCT case_number) AS unique_values_count FROM incident_records
UNION ALL SELECT 'date' AS column_name, count(DISTINCT date) AS unique_values_count FROM incident_records
UNION ALL SELECT 'block' AS column_name, count(DISTINCT block) AS unique_values_count FROM incident_records
UNION ALL SELECT 'iucr' AS column_name, count(DISTINCT iucr) AS unique_values_count FROM incident_records
UNION ALL SELECT 'primary_type' AS column_name, count(DISTINCT primary_type) AS unique_values_count FROM incident_records
UNION ALL SELECT 'description' AS column_name, count(DISTINCT description) AS unique_values_count FROM incident_records
UNION ALL SELECT 'location_description' AS column_name, count(DISTINCT location_description) AS unique_values_count FROM incident_records
UNION ALL SELECT 'arrest' AS column_name, count(DISTINCT arrest) AS unique_values_count FROM incident_records
UNION ALL SELECT 'domestic' AS column_name, count(DISTINCT domestic) AS unique_values_count FROM incident_records
UNION ALL SELECT 'beat' AS column_name, count(DISTINCT beat) AS unique_values_count FROM incident_records
UNION ALL SELECT 'district' AS column_name, count(DISTINCT district) AS unique_values_count FROM incident_records
UNION ALL SELECT 'ward' AS column_name, count(DISTINCT ward) AS unique_values_count FROM incident_records
UNION ALL SELECT 'community_area' AS column_name, count(DISTINCT community_area) AS unique_values_count FROM incident_records
UNION ALL SELECT 'fbi_code' AS column_name, count(DISTINCT fbi_code) AS unique_values_count FROM incident_records
UNION ALL SELECT 'x_coordinate' AS column_name, count(DISTINCT CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END) AS unique_values_count FROM incident_records
UNION ALL SELECT 'y_coordinate' AS column_name, count(DISTINCT CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END) AS unique_values_count FROM incident_records
UNION ALL SELECT 'year' AS column_name, count(DISTINCT year) AS unique_values_count FROM incident_records
UNION ALL SELECT 'updated_on' AS column_name, count(DISTINCT updated_on) AS unique_values_count FROM incident_records
UNION ALL SELECT 'latitude' AS column_name, count(DISTINCT CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS unique_values_count FROM incident_records
UNION ALL SELECT 'longitude' AS column_name, count(DISTINCT CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS unique_values_count FROM incident_records
UNION ALL SELECT 'location' AS column_name, count(DISTINCT location) AS unique_values_count FROM incident_records
