SELECT 'incidents' AS feed, (SELECT count(*) FROM extract_incidents) AS rows_in,
       (SELECT coalesce(sum(CAST((arrest IS NULL) AS BIGINT) + CAST((domestic IS NULL) AS BIGINT) + CAST((description IS NULL) AS BIGINT) + CAST((primary_type IS NULL) AS BIGINT) + CAST((fbi_code IS NULL) AS BIGINT) + CAST((location_description IS NULL) AS BIGINT) + CAST((community_area IS NULL) AS BIGINT) + CAST((district IS NULL) AS BIGINT) + CAST((ward IS NULL) AS BIGINT) + CAST((beat IS NULL) AS BIGINT) + CAST((block IS NULL) AS BIGINT) + CAST((latitude IS NULL OR isnan(latitude)) AS BIGINT) + CAST((longitude IS NULL OR isnan(longitude)) AS BIGINT) + CAST((x_coordinate IS NULL OR isnan(x_coordinate)) AS BIGINT) + CAST((y_coordinate IS NULL OR isnan(y_coordinate)) AS BIGINT) + CAST((date IS NULL) AS BIGINT)), 0) FROM extract_incidents) AS null_cells,
       (SELECT count(*) FROM extract_incidents WHERE (CAST((arrest IS NULL) AS BIGINT) + CAST((domestic IS NULL) AS BIGINT) + CAST((description IS NULL) AS BIGINT) + CAST((primary_type IS NULL) AS BIGINT) + CAST((fbi_code IS NULL) AS BIGINT) + CAST((location_description IS NULL) AS BIGINT) + CAST((community_area IS NULL) AS BIGINT) + CAST((district IS NULL) AS BIGINT) + CAST((ward IS NULL) AS BIGINT) + CAST((beat IS NULL) AS BIGINT) + CAST((block IS NULL) AS BIGINT) + CAST((latitude IS NULL OR isnan(latitude)) AS BIGINT) + CAST((longitude IS NULL OR isnan(longitude)) AS BIGINT) + CAST((x_coordinate IS NULL OR isnan(x_coordinate)) AS BIGINT) + CAST((y_coordinate IS NULL OR isnan(y_coordinate)) AS BIGINT) + CAST((date IS NULL) AS BIGINT)) > 0) AS rows_dropped,
       (SELECT count(*) FROM (SELECT * FROM extract_incidents WHERE (CAST((arrest IS NULL) AS BIGINT) + CAST((domestic IS NULL) AS BIGINT) + CAST((description IS NULL) AS BIGINT) + CAST((primary_type IS NULL) AS BIGINT) + CAST((fbi_code IS NULL) AS BIGINT) + CAST((location_description IS NULL) AS BIGINT) + CAST((community_area IS NULL) AS BIGINT) + CAST((district IS NULL) AS BIGINT) + CAST((ward IS NULL) AS BIGINT) + CAST((beat IS NULL) AS BIGINT) + CAST((block IS NULL) AS BIGINT) + CAST((latitude IS NULL OR isnan(latitude)) AS BIGINT) + CAST((longitude IS NULL OR isnan(longitude)) AS BIGINT) + CAST((x_coordinate IS NULL OR isnan(x_coordinate)) AS BIGINT) + CAST((y_coordinate IS NULL OR isnan(y_coordinate)) AS BIGINT) + CAST((date IS NULL) AS BIGINT)) = 0)) AS rows_out,
       (SELECT count(*) FROM (SELECT * FROM extract_incidents WHERE (CAST((arrest IS NULL) AS BIGINT) + CAST((domestic IS NULL) AS BIGINT) + CAST((description IS NULL) AS BIGINT) + CAST((primary_type IS NULL) AS BIGINT) + CAST((fbi_code IS NULL) AS BIGINT) + CAST((location_description IS NULL) AS BIGINT) + CAST((community_area IS NULL) AS BIGINT) + CAST((district IS NULL) AS BIGINT) + CAST((ward IS NULL) AS BIGINT) + CAST((beat IS NULL) AS BIGINT) + CAST((block IS NULL) AS BIGINT) + CAST((latitude IS NULL OR isnan(latitude)) AS BIGINT) + CAST((longitude IS NULL OR isnan(longitude)) AS BIGINT) + CAST((x_coordinate IS NULL OR isnan(x_coordinate)) AS BIGINT) + CAST((y_coordinate IS NULL OR isnan(y_coordinate)) AS BIGINT) + CAST((date IS NULL) AS BIGINT)) = 0)) - (SELECT count(*) FROM (SELECT DISTINCT arrest, domestic, description, primary_type, fbi_code, location_description, community_area, district, ward, beat, block, latitude, longitude, x_coordinate, y_coordinate, date FROM (SELECT * FROM extract_incidents WHERE (CAST((arrest IS NULL) AS BIGINT) + CAST((domestic IS NULL) AS BIGINT) + CAST((description IS NULL) AS BIGINT) + CAST((primary_type IS NULL) AS BIGINT) + CAST((fbi_code IS NULL) AS BIGINT) + CAST((location_description IS NULL) AS BIGINT) + CAST((community_area IS NULL) AS BIGINT) + CAST((district IS NULL) AS BIGINT) + CAST((ward IS NULL) AS BIGINT) + CAST((beat IS NULL) AS BIGINT) + CAST((block IS NULL) AS BIGINT) + CAST((latitude IS NULL OR isnan(latitude)) AS BIGINT) + CAST((longitude IS NULL OR isnan(longitude)) AS BIGINT) + CAST((x_coordinate IS NULL OR isnan(x_coordinate)) AS BIGINT) + CAST((y_coordinate IS NULL OR isnan(y_coordinate)) AS BIGINT) + CAST((date IS NULL) AS BIGINT)) = 0))) AS duplicate_rows,
       NULL::BIGINT AS duplicate_keys
UNION ALL
SELECT 'weather' AS feed, (SELECT count(*) FROM extract_weather) AS rows_in,
       (SELECT coalesce(sum(CAST((temp IS NULL OR isnan(temp)) AS BIGINT) + CAST((prcp IS NULL OR isnan(prcp)) AS BIGINT)), 0) FROM extract_weather) AS null_cells,
       (SELECT count(*) FROM extract_weather WHERE (CAST((temp IS NULL OR isnan(temp)) AS BIGINT) + CAST((prcp IS NULL OR isnan(prcp)) AS BIGINT)) > 0) AS rows_dropped,
       (SELECT count(*) FROM (SELECT * FROM extract_weather WHERE (CAST((temp IS NULL OR isnan(temp)) AS BIGINT) + CAST((prcp IS NULL OR isnan(prcp)) AS BIGINT)) = 0)) AS rows_out,
       (SELECT count(*) FROM (SELECT * FROM extract_weather WHERE (CAST((temp IS NULL OR isnan(temp)) AS BIGINT) + CAST((prcp IS NULL OR isnan(prcp)) AS BIGINT)) = 0)) - (SELECT count(*) FROM (SELECT DISTINCT date, temp, prcp FROM (SELECT * FROM extract_weather WHERE (CAST((temp IS NULL OR isnan(temp)) AS BIGINT) + CAST((prcp IS NULL OR isnan(prcp)) AS BIGINT)) = 0))) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT * FROM extract_weather WHERE (CAST((temp IS NULL OR isnan(temp)) AS BIGINT) + CAST((prcp IS NULL OR isnan(prcp)) AS BIGINT)) = 0)) - (SELECT count(*) FROM (SELECT DISTINCT date FROM (SELECT * FROM extract_weather WHERE (CAST((temp IS NULL OR isnan(temp)) AS BIGINT) + CAST((prcp IS NULL OR isnan(prcp)) AS BIGINT)) = 0))) AS duplicate_keys
UNION ALL
SELECT 'unemployment' AS feed, (SELECT count(*) FROM extract_unemployment) AS rows_in,
       (SELECT coalesce(sum(CAST((unemployment_rate IS NULL OR isnan(unemployment_rate)) AS BIGINT)), 0) FROM extract_unemployment) AS null_cells,
       (SELECT count(*) FROM extract_unemployment WHERE (CAST((unemployment_rate IS NULL OR isnan(unemployment_rate)) AS BIGINT)) > 0) AS rows_dropped,
       (SELECT count(*) FROM (SELECT * FROM extract_unemployment WHERE (CAST((unemployment_rate IS NULL OR isnan(unemployment_rate)) AS BIGINT)) = 0)) AS rows_out,
       (SELECT count(*) FROM (SELECT * FROM extract_unemployment WHERE (CAST((unemployment_rate IS NULL OR isnan(unemployment_rate)) AS BIGINT)) = 0)) - (SELECT count(*) FROM (SELECT DISTINCT date, unemployment_rate FROM (SELECT * FROM extract_unemployment WHERE (CAST((unemployment_rate IS NULL OR isnan(unemployment_rate)) AS BIGINT)) = 0))) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT * FROM extract_unemployment WHERE (CAST((unemployment_rate IS NULL OR isnan(unemployment_rate)) AS BIGINT)) = 0)) - (SELECT count(*) FROM (SELECT DISTINCT date FROM (SELECT * FROM extract_unemployment WHERE (CAST((unemployment_rate IS NULL OR isnan(unemployment_rate)) AS BIGINT)) = 0))) AS duplicate_keys
UNION ALL
SELECT 'graduation' AS feed, (SELECT count(*) FROM extract_graduation) AS rows_in,
       (SELECT coalesce(sum(CAST((grad_rate IS NULL OR isnan(grad_rate)) AS BIGINT)), 0) FROM extract_graduation) AS null_cells,
       (SELECT count(*) FROM extract_graduation WHERE (CAST((grad_rate IS NULL OR isnan(grad_rate)) AS BIGINT)) > 0) AS rows_dropped,
       (SELECT count(*) FROM (SELECT * FROM extract_graduation WHERE (CAST((grad_rate IS NULL OR isnan(grad_rate)) AS BIGINT)) = 0)) AS rows_out,
       (SELECT count(*) FROM (SELECT * FROM extract_graduation WHERE (CAST((grad_rate IS NULL OR isnan(grad_rate)) AS BIGINT)) = 0)) - (SELECT count(*) FROM (SELECT DISTINCT year, grad_rate FROM (SELECT * FROM extract_graduation WHERE (CAST((grad_rate IS NULL OR isnan(grad_rate)) AS BIGINT)) = 0))) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT * FROM extract_graduation WHERE (CAST((grad_rate IS NULL OR isnan(grad_rate)) AS BIGINT)) = 0)) - (SELECT count(*) FROM (SELECT DISTINCT year FROM (SELECT * FROM extract_graduation WHERE (CAST((grad_rate IS NULL OR isnan(grad_rate)) AS BIGINT)) = 0))) AS duplicate_keys
