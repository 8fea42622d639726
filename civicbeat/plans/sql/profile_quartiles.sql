SELECT column_name, round_even((q[1]) * 100, 0) / 100 AS p25, round_even((q[2]) * 100, 0) / 100 AS p50, round_even((q[3]) * 100, 0) / 100 AS p75 FROM (
  SELECT 'unique_key' AS column_name, quantile_cont(unique_key::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'beat' AS column_name, quantile_cont(beat::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'district' AS column_name, quantile_cont(district::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'ward' AS column_name, quantile_cont(ward::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'community_area' AS column_name, quantile_cont(community_area::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'x_coordinate' AS column_name, quantile_cont(CASE WHEN isnan(x_coordinate) THEN NULL ELSE x_coordinate END::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'y_coordinate' AS column_name, quantile_cont(CASE WHEN isnan(y_coordinate) THEN NULL ELSE y_coordinate END::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'year' AS column_name, quantile_cont(year::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'latitude' AS column_name, quantile_cont(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
  UNION ALL SELECT 'longitude' AS column_name, quantile_cont(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM incident_records
)
