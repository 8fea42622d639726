SELECT column_name, count, non_null_values, count - non_null_values AS null_values,
       100.0::DOUBLE * non_null_values / count AS pct_of_non_nulls,
       100.0::DOUBLE - 100.0::DOUBLE * non_null_values / count AS pct_of_nulls
FROM (
  SELECT 0 AS o, 'unique_key' AS column_name, count(*) AS count, count(unique_key) AS non_null_values FROM incident_records
  UNION ALL SELECT 1 AS o, 'case_number' AS column_name, count(*) AS count, count(case_number) AS non_null_values FROM incident_records
  UNION ALL SELECT 2 AS o, 'date' AS column_name, count(*) AS count, count(date) AS non_null_values FROM incident_records
  UNION ALL SELECT 3 AS o, 'block' AS column_name, count(*) AS count, count(block) AS non_null_values FROM incident_records
  UNION ALL SELECT 4 AS o, 'iucr' AS column_name, count(*) AS count, count(iucr) AS non_null_values FROM incident_records
  UNION ALL SELECT 5 AS o, 'primary_type' AS column_name, count(*) AS count, count(primary_type) AS non_null_values FROM incident_records
  UNION ALL SELECT 6 AS o, 'description' AS column_name, count(*) AS count, count(description) AS non_null_values FROM incident_records
  UNION ALL SELECT 7 AS o, 'location_description' AS column_name, count(*) AS count, count(location_description) AS non_null_values FROM incident_records
  UNION ALL SELECT 8 AS o, 'arrest' AS column_name, count(*) AS count, count(arrest) AS non_null_values FROM incident_records
  UNION ALL SELECT 9 AS o, 'domestic' AS column_name, count(*) AS count, count(domestic) AS non_null_values FROM incident_records
  UNION ALL SELECT 10 AS o, 'beat' AS column_name, count(*) AS count, count(beat) AS non_null_values FROM incident_records
  UNION ALL SELECT 11 AS o, 'district' AS column_name, count(*) AS count, count(district) AS non_null_values FROM incident_records
  UNION ALL SELECT 12 AS o, 'ward' AS column_name, count(*) AS count, count(ward) AS non_null_values FROM incident_records
  UNION ALL SELECT 13 AS o, 'community_area' AS column_name, count(*) AS count, count(community_area) AS non_null_values FROM incident_records
  UNION ALL SELECT 14 AS o, 'fbi_code' AS column_name, count(*) AS count, count(fbi_code) AS non_null_values FROM incident_records
  UNION ALL SELECT 15 AS o, 'x_coordinate' AS column_name, count(*) AS count, count(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END) AS non_null_values FROM incident_records
  UNION ALL SELECT 16 AS o, 'y_coordinate' AS column_name, count(*) AS count, count(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END) AS non_null_values FROM incident_records
  UNION ALL SELECT 17 AS o, 'year' AS column_name, count(*) AS count, count(year) AS non_null_values FROM incident_records
  UNION ALL SELECT 18 AS o, 'updated_on' AS column_name, count(*) AS count, count(updated_on) AS non_null_values FROM incident_records
  UNION ALL SELECT 19 AS o, 'latitude' AS column_name, count(*) AS count, count(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS non_null_values FROM incident_records
  UNION ALL SELECT 20 AS o, 'longitude' AS column_name, count(*) AS count, count(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS non_null_values FROM incident_records
  UNION ALL SELECT 21 AS o, 'location' AS column_name, count(*) AS count, count(location) AS non_null_values FROM incident_records
)
