SELECT CAST(m AS DATE) AS month_start,
       f.intercept + f.slope * CAST(CAST(m AS DATE) - DATE '1970-01-01' AS DOUBLE) AS forecast,
       f.slope, f.intercept
FROM (
  SELECT regr_slope(CAST(crime_count AS DOUBLE), CAST(month_start - DATE '1970-01-01' AS DOUBLE)) AS slope,
         regr_intercept(CAST(crime_count AS DOUBLE), CAST(month_start - DATE '1970-01-01' AS DOUBLE)) AS intercept
  FROM kpi_crimes_vs_unemployment
) f,
(SELECT unnest(generate_series(DATE '2020-01-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS m) months
