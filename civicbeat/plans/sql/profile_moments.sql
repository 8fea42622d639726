SELECT 'unique_key' AS column_name, count(unique_key) AS n, round_even((avg(unique_key)) * 100, 0) / 100 AS mean, round_even((stddev_samp(unique_key)) * 100, 0) / 100 AS std, round_even((min(unique_key)) * 100, 0) / 100 AS min, round_even((max(unique_key)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'beat' AS column_name, count(beat) AS n, round_even((avg(beat)) * 100, 0) / 100 AS mean, round_even((stddev_samp(beat)) * 100, 0) / 100 AS std, round_even((min(beat)) * 100, 0) / 100 AS min, round_even((max(beat)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'district' AS column_name, count(district) AS n, round_even((avg(district)) * 100, 0) / 100 AS mean, round_even((stddev_samp(district)) * 100, 0) / 100 AS std, round_even((min(district)) * 100, 0) / 100 AS min, round_even((max(district)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'ward' AS column_name, count(ward) AS n, round_even((avg(ward)) * 100, 0) / 100 AS mean, round_even((stddev_samp(ward)) * 100, 0) / 100 AS std, round_even((min(ward)) * 100, 0) / 100 AS min, round_even((max(ward)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'community_area' AS column_name, count(community_area) AS n, round_even((avg(community_area)) * 100, 0) / 100 AS mean, round_even((stddev_samp(community_area)) * 100, 0) / 100 AS std, round_even((min(community_area)) * 100, 0) / 100 AS min, round_even((max(community_area)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'x_coordinate' AS column_name, count(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END) AS n, round_even((avg(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END)) * 100, 0) / 100 AS min, round_even((max(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'y_coordinate' AS column_name, count(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END) AS n, round_even((avg(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END)) * 100, 0) / 100 AS min, round_even((max(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'year' AS column_name, count(year) AS n, round_even((avg(year)) * 100, 0) / 100 AS mean, round_even((stddev_samp(year)) * 100, 0) / 100 AS std, round_even((min(year)) * 100, 0) / 100 AS min, round_even((max(year)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'latitude' AS column_name, count(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS n, round_even((avg(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) * 100, 0) / 100 AS min, round_even((max(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) * 100, 0) / 100 AS max FROM incident_records
UNION ALL SELECT 'longitude' AS column_name, count(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS n, round_even((avg(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) * 100, 0) / 100 AS min, round_even((max(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) * 100, 0) / 100 AS max FROM incident_records
