SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN arrest IS NULL THEN 'arrest' END,
      CASE WHEN domestic IS NULL THEN 'domestic' END,
      CASE WHEN description IS NULL THEN 'description' END,
      CASE WHEN primary_type IS NULL THEN 'primary_type' END,
      CASE WHEN fbi_code IS NULL THEN 'fbi_code' END,
      CASE WHEN location_description IS NULL THEN 'location_description' END,
      CASE WHEN community_area IS NULL THEN 'community_area' END,
      CASE WHEN district IS NULL THEN 'district' END,
      CASE WHEN ward IS NULL THEN 'ward' END,
      CASE WHEN beat IS NULL THEN 'beat' END,
      CASE WHEN block IS NULL THEN 'block' END,
      CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'latitude' END,
      CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'longitude' END,
      CASE WHEN x_coordinate IS NULL OR isnan(x_coordinate) THEN 'x_coordinate' END,
      CASE WHEN y_coordinate IS NULL OR isnan(y_coordinate) THEN 'y_coordinate' END,
      CASE WHEN date IS NULL THEN 'date' END], lambda x: x IS NOT NULL) AS null_columns
  FROM extract_incidents
) WHERE len(null_columns) > 0
