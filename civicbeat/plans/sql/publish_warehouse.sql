, once AS (
  SELECT arrest, domestic, description, primary_type, fbi_code, location_description, community_area, district, ward, beat,
         block, latitude, longitude, x_coordinate, y_coordinate, date, min(unique_key) AS unique_key
  FROM (SELECT c.* FROM current_incidents c SEMI JOIN clean_incidents k
        ON c.date = k.date AND c.block = k.block AND c.description = k.description AND c.latitude = k.latitude
        AND c.longitude = k.longitude AND c.location_description = k.location_description AND c.ward = k.ward
        AND c.district = k.district AND c.community_area = k.community_area AND c.beat = k.beat AND c.fbi_code = k.fbi_code
        AND c.primary_type = k.primary_type AND c.x_coordinate = k.x_coordinate AND c.y_coordinate = k.y_coordinate)
  GROUP BY ALL
), seen AS (
  SELECT *, min(unique_key) OVER (PARTITION BY fbi_code, primary_type) AS code_key,
         min(unique_key) OVER (PARTITION BY location_description, community_area, district, ward, beat, block,
                                            latitude, longitude, x_coordinate, y_coordinate) AS place_key
  FROM once
)
SELECT strftime(CAST(timezone('UTC', date) AS DATE), '%Y%m%d') AS date_id,
       999 + dense_rank() OVER (ORDER BY place_key) AS location_id, 999 + dense_rank() OVER (ORDER BY code_key) AS code_id,
       arrest, domestic, description, temp, prcp, unemployment_rate, grad_rate
FROM seen
LEFT JOIN (SELECT date_id, max(temp) AS temp, max(prcp) / 10 AS prcp FROM fact_weather GROUP BY date_id) w
  ON w.date_id = strftime(CAST(timezone('UTC', date) AS DATE), '%Y%m%d')
LEFT JOIN (SELECT date_id, max(unemployment_rate) AS unemployment_rate FROM fact_unemployment GROUP BY date_id) u ON u.date_id = strftime(CAST(timezone('UTC', date) AS DATE), '%Y%m%d')
LEFT JOIN (SELECT date_id, max(grad_rate) AS grad_rate FROM fact_graduation GROUP BY date_id) g ON g.date_id = strftime(CAST(timezone('UTC', date) AS DATE), '%Y%m%d')
