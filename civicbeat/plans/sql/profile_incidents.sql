SELECT column_name, col_data_type, col_memory,
       100.0::DOUBLE * col_memory / sum(col_memory) OVER () AS pct_of_total_memory,
       non_null_values, 100.0::DOUBLE * non_null_values / count AS pct_of_non_nulls,
       count - non_null_values AS null_values, 100.0::DOUBLE - 100.0::DOUBLE * non_null_values / count AS pct_of_nulls,
       unique_values_count, count, mean, std, min, p25, p50, p75, max
FROM (
  SELECT 'arrest' AS column_name, 'boolean' AS col_data_type, 1 * count(*) / 1048576.0::DOUBLE AS col_memory, count(arrest) AS non_null_values, count(*) AS count, count(DISTINCT arrest) AS unique_values_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM extract_incidents
  UNION ALL SELECT 'domestic' AS column_name, 'boolean' AS col_data_type, 1 * count(*) / 1048576.0::DOUBLE AS col_memory, count(domestic) AS non_null_values, count(*) AS count, count(DISTINCT domestic) AS unique_values_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM extract_incidents
  UNION ALL SELECT 'description' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(description)), 0) / 1048576.0::DOUBLE AS col_memory, count(description) AS non_null_values, count(*) AS count, count(DISTINCT description) AS unique_values_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM extract_incidents
  UNION ALL SELECT 'primary_type' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(primary_type)), 0) / 1048576.0::DOUBLE AS col_memory, count(primary_type) AS non_null_values, count(*) AS count, count(DISTINCT primary_type) AS unique_values_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM extract_incidents
  UNION ALL SELECT 'fbi_code' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(fbi_code)), 0) / 1048576.0::DOUBLE AS col_memory, count(fbi_code) AS non_null_values, count(*) AS count, count(DISTINCT fbi_code) AS unique_values_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM extract_incidents
  UNION ALL SELECT 'location_description' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(location_description)), 0) / 1048576.0::DOUBLE AS col_memory, count(location_description) AS non_null_values, count(*) AS count, count(DISTINCT location_description) AS unique_values_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM extract_incidents
  UNION ALL SELECT 'community_area' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(community_area) AS non_null_values, count(*) AS count, count(DISTINCT community_area) AS unique_values_count, round_even((avg(community_area)) * 100, 0) / 100 AS mean, round_even((stddev_samp(community_area)) * 100, 0) / 100 AS std, round_even((min(community_area)) * 100, 0) / 100 AS min, round_even((quantile_cont(community_area::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(community_area::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(community_area::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(community_area)) * 100, 0) / 100 AS max FROM extract_incidents
  UNION ALL SELECT 'district' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(district) AS non_null_values, count(*) AS count, count(DISTINCT district) AS unique_values_count, round_even((avg(district)) * 100, 0) / 100 AS mean, round_even((stddev_samp(district)) * 100, 0) / 100 AS std, round_even((min(district)) * 100, 0) / 100 AS min, round_even((quantile_cont(district::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(district::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(district::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(district)) * 100, 0) / 100 AS max FROM extract_incidents
  UNION ALL SELECT 'ward' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(ward) AS non_null_values, count(*) AS count, count(DISTINCT ward) AS unique_values_count, round_even((avg(ward)) * 100, 0) / 100 AS mean, round_even((stddev_samp(ward)) * 100, 0) / 100 AS std, round_even((min(ward)) * 100, 0) / 100 AS min, round_even((quantile_cont(ward::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(ward::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(ward::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(ward)) * 100, 0) / 100 AS max FROM extract_incidents
  UNION ALL SELECT 'beat' AS column_name, 'bigint' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(beat) AS non_null_values, count(*) AS count, count(DISTINCT beat) AS unique_values_count, round_even((avg(beat)) * 100, 0) / 100 AS mean, round_even((stddev_samp(beat)) * 100, 0) / 100 AS std, round_even((min(beat)) * 100, 0) / 100 AS min, round_even((quantile_cont(beat::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(beat::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(beat::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(beat)) * 100, 0) / 100 AS max FROM extract_incidents
  UNION ALL SELECT 'block' AS column_name, 'string' AS col_data_type, coalesce(sum(strlen(block)), 0) / 1048576.0::DOUBLE AS col_memory, count(block) AS non_null_values, count(*) AS count, count(DISTINCT block) AS unique_values_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM extract_incidents
  UNION ALL SELECT 'latitude' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS non_null_values, count(*) AS count, count(DISTINCT CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS unique_values_count, round_even((avg(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) * 100, 0) / 100 AS min, round_even((quantile_cont(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) * 100, 0) / 100 AS max FROM extract_incidents
  UNION ALL SELECT 'longitude' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS non_null_values, count(*) AS count, count(DISTINCT CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS unique_values_count, round_even((avg(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) * 100, 0) / 100 AS min, round_even((quantile_cont(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) * 100, 0) / 100 AS max FROM extract_incidents
  UNION ALL SELECT 'x_coordinate' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END) AS non_null_values, count(*) AS count, count(DISTINCT CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END) AS unique_values_count, round_even((avg(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END)) * 100, 0) / 100 AS min, round_even((quantile_cont(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END)) * 100, 0) / 100 AS max FROM extract_incidents
  UNION ALL SELECT 'y_coordinate' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END) AS non_null_values, count(*) AS count, count(DISTINCT CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END) AS unique_values_count, round_even((avg(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END)) * 100, 0) / 100 AS min, round_even((quantile_cont(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END)) * 100, 0) / 100 AS max FROM extract_incidents
  UNION ALL SELECT 'date' AS column_name, 'timestamp' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(date) AS non_null_values, count(*) AS count, count(DISTINCT date) AS unique_values_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM extract_incidents
)
