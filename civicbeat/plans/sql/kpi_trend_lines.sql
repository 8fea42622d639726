SELECT p.measure, p.month_start, p.value,
       f.intercept + f.slope * p.x AS fitted, f.slope, f.intercept
FROM (
  SELECT 'crime_count' AS measure, month_start, CAST(crime_count AS DOUBLE) AS value,
         CAST(month_start - DATE '1970-01-01' AS DOUBLE) AS x FROM kpi_crimes_vs_unemployment
  UNION ALL
  SELECT 'unemployment_rate', month_start, unemployment_rate,
         CAST(month_start - DATE '1970-01-01' AS DOUBLE) FROM kpi_crimes_vs_unemployment
) p
JOIN (
  SELECT measure, regr_slope(value, x) AS slope, regr_intercept(value, x) AS intercept
  FROM (
    SELECT 'crime_count' AS measure, CAST(crime_count AS DOUBLE) AS value,
           CAST(month_start - DATE '1970-01-01' AS DOUBLE) AS x FROM kpi_crimes_vs_unemployment
    UNION ALL
    SELECT 'unemployment_rate', unemployment_rate, CAST(month_start - DATE '1970-01-01' AS DOUBLE)
    FROM kpi_crimes_vs_unemployment
  ) GROUP BY measure
) f ON p.measure = f.measure
