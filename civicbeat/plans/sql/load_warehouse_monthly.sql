, loads AS (
  SELECT date_trunc('month', timezone('UTC', updated_on))::DATE AS load_month, count(*) AS delivered,
         count(DISTINCT unique_key) AS incidents
  FROM incident_records GROUP BY 1
), firsts AS (
  SELECT date_trunc('month', timezone('UTC', min(updated_on)))::DATE AS load_month, unique_key FROM incident_records GROUP BY unique_key
), states AS (
  SELECT l.load_month, r.* FROM loads l JOIN incident_records r ON timezone('UTC', r.updated_on) < l.load_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY l.load_month, r.unique_key ORDER BY r.updated_on DESC) = 1
), facts AS (
  SELECT * FROM states
  WHERE location_description IS NOT NULL AND description IS NOT NULL AND primary_type IS NOT NULL AND fbi_code IS NOT NULL
    AND block IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL AND community_area + district + ward + beat IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(x_coordinate) AND NOT isnan(y_coordinate)
    AND year(timezone('UTC', date)) BETWEEN 2011 AND 2019
), places AS (
  SELECT min(load_month) AS load_month FROM facts
  GROUP BY location_description, community_area, district, ward, beat, block, latitude, longitude, x_coordinate, y_coordinate
), codes AS (
  SELECT min(load_month) AS load_month FROM facts GROUP BY fbi_code, primary_type
)
SELECT l.load_month, l.delivered, count(f.unique_key) AS new_incidents, l.incidents - count(f.unique_key) AS revised_incidents,
       (SELECT count(*) FROM facts x WHERE x.load_month = l.load_month) AS fact_rows,
       (SELECT count(*) FROM places x WHERE x.load_month <= l.load_month) AS location_rows,
       (SELECT count(*) FROM codes x WHERE x.load_month <= l.load_month) AS code_rows
FROM loads l LEFT JOIN firsts f ON f.load_month = l.load_month
GROUP BY l.load_month, l.delivered, l.incidents
