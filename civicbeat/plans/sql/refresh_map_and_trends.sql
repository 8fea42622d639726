, monthly AS (
  SELECT date_trunc('month', full_date)::DATE AS month_start, count(code_id)::DOUBLE AS crime_count,
         max(unemployment_rate) AS unemployment_rate, (date_trunc('month', full_date)::DATE - DATE '1970-01-01')::DOUBLE AS x
  FROM model_rows WHERE full_date BETWEEN DATE '2014-01-01' AND DATE '2018-12-31' GROUP BY ALL
), measures AS (
  SELECT 'crime_count' AS measure, month_start, x, crime_count AS y FROM monthly
  UNION ALL SELECT 'unemployment_rate', month_start, x, unemployment_rate FROM monthly
), fits AS (
  SELECT measure, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM measures GROUP BY measure
), points AS (
  SELECT district, latitude, longitude, block, count(*)::DOUBLE AS amount,
         CASE WHEN min(location_description) = max(location_description) THEN min(location_description)
              WHEN min(location_description) IS NOT NULL THEN '*' END AS place
  FROM incident_rows WHERE full_date BETWEEN DATE '2014-01-01' AND DATE '2018-12-31' GROUP BY district, latitude, longitude, block
)
SELECT 'trend' AS report, measure, month_start, NULL::BIGINT AS district, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude,
       NULL AS block, intercept + slope * x AS amount, NULL AS place
FROM measures JOIN fits USING (measure)
UNION ALL
SELECT 'forecast', NULL, m::DATE, NULL, NULL, NULL, NULL, intercept + slope * (m::DATE - DATE '1970-01-01'), NULL
FROM fits, (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2019-12-01', INTERVAL 1 MONTH)) AS m) WHERE measure = 'crime_count'
UNION ALL
SELECT 'page', NULL, NULL, district, latitude, longitude, block, amount, NULL FROM points WHERE district = 7
UNION ALL
SELECT 'viewport', NULL, NULL, district, latitude, longitude, block, amount, NULL FROM points
WHERE 6378137.0 * radians(longitude) BETWEEN -9755575.2261185329 AND -9753875.1307578292
  AND 6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) BETWEEN 5142500.6081899423 AND 5143839.1758383997
UNION ALL
SELECT 'place', NULL, NULL, district, latitude, longitude, block, NULL, place FROM points
