SELECT column_name, col_data_type, col_memory, 100.0::DOUBLE * col_memory / sum(col_memory) OVER () AS pct_of_total_memory
FROM (
  SELECT 0 AS o, 'unique_key' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 1 AS o, 'case_number' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(case_number)), 0) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 2 AS o, 'date' AS column_name, 'timestamp' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 3 AS o, 'block' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(block)), 0) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 4 AS o, 'iucr' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(iucr)), 0) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 5 AS o, 'primary_type' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(primary_type)), 0) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 6 AS o, 'description' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(description)), 0) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 7 AS o, 'location_description' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(location_description)), 0) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 8 AS o, 'arrest' AS column_name, 'boolean' AS col_data_type, 1 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 9 AS o, 'domestic' AS column_name, 'boolean' AS col_data_type, 1 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 10 AS o, 'beat' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 11 AS o, 'district' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 12 AS o, 'ward' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 13 AS o, 'community_area' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 14 AS o, 'fbi_code' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(fbi_code)), 0) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 15 AS o, 'x_coordinate' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 16 AS o, 'y_coordinate' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 17 AS o, 'year' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 18 AS o, 'updated_on' AS column_name, 'timestamp' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 19 AS o, 'latitude' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 20 AS o, 'longitude' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory FROM incident_records
  UNION ALL SELECT 21 AS o, 'location' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(location)), 0) / 1048576.0::DOUBLE AS col_memory FROM incident_records
)
