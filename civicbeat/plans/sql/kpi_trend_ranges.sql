FROM (
WITH points AS (
  SELECT 'crime_count' AS measure, month_start, CAST(crime_count AS DOUBLE) AS value,
         CAST(month_start - DATE '1970-01-01' AS DOUBLE) AS x FROM kpi_crimes_vs_unemployment
  UNION ALL
  SELECT 'unemployment_rate', month_start, unemployment_rate,
         CAST(month_start - DATE '1970-01-01' AS DOUBLE) FROM kpi_crimes_vs_unemployment
),
lines AS (
  -- A point is drawn as often as its digest exceeds a limit of the Poisson distribution with mean 1.
  SELECT measure, draw, regr_slope(value, x) AS slope, regr_intercept(value, x) AS intercept
  FROM (SELECT p.*, d.draw, CAST('0x' || substr(md5(concat_ws('|', d.draw, p.measure, p.month_start)), 1, 8) AS BIGINT)
                            / 4294967296.0 AS share
        FROM points p, range(1, 1001) d(draw)) s
  JOIN (SELECT sum(exp(-1) / factorial(CAST(k AS INTEGER))) OVER (ORDER BY k) AS at_most FROM range(0, 11) n(k)) l
    ON l.at_most <= s.share
  GROUP BY measure, draw HAVING regr_slope(value, x) IS NOT NULL
)
SELECT p.measure, p.month_start, p.value, t.fitted, r.fitted_low, r.fitted_high, t.slope, r.slope_low, r.slope_high
FROM points p
JOIN (SELECT q.measure, q.month_start, f.intercept + f.slope * q.x AS fitted, f.slope
      FROM points q JOIN (SELECT measure, regr_slope(value, x) AS slope, regr_intercept(value, x) AS intercept
                          FROM points GROUP BY measure) f USING (measure)) t USING (measure, month_start)
LEFT JOIN (
  SELECT measure, month_start,
         list_sort(list(intercept + slope * x))[CAST(ceil(count(*) * 0.025) AS BIGINT)] AS fitted_low,
         list_sort(list(intercept + slope * x))[CAST(count(*) + 1 - ceil(count(*) * 0.025) AS BIGINT)] AS fitted_high,
         list_sort(list(slope))[CAST(ceil(count(*) * 0.025) AS BIGINT)] AS slope_low,
         list_sort(list(slope))[CAST(count(*) + 1 - ceil(count(*) * 0.025) AS BIGINT)] AS slope_high
  FROM points JOIN lines USING (measure) GROUP BY measure, month_start
) r USING (measure, month_start)
)
