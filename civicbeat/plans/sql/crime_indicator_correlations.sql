, months AS (
  SELECT CAST(unnest(generate_series(DATE '2011-01-01', DATE '2019-12-01', INTERVAL 1 MONTH)) AS DATE) AS m
),
kinds AS (SELECT DISTINCT primary_type FROM clean_incidents UNION ALL SELECT NULL),
crimes AS (
  SELECT primary_type, date_trunc('month', timezone('UTC', date))::DATE AS m, count(*) AS n
  FROM clean_incidents GROUP BY GROUPING SETS ((primary_type, m), (m))
),
by_month AS (
  SELECT date_trunc('month', full_date)::DATE AS m, max(temp) AS temp, max(prcp) / 10 AS prcp,
         max(unemployment_rate) AS unemployment_rate, max(grad_rate) AS grad_rate
  FROM model_rows GROUP BY 1
),
indicators AS (
  SELECT m, 'temp' AS indicator, temp AS x FROM by_month
  UNION ALL SELECT m, 'prcp', prcp FROM by_month
  UNION ALL SELECT m, 'unemployment_rate', unemployment_rate FROM by_month
  UNION ALL SELECT m, 'grad_rate', grad_rate FROM by_month
),
points AS (
  SELECT k.primary_type, i.indicator, i.x, coalesce(c.n, 0)::DOUBLE AS y
  FROM kinds k CROSS JOIN months JOIN indicators i USING (m)
  LEFT JOIN crimes c ON c.m = months.m AND c.primary_type IS NOT DISTINCT FROM k.primary_type
)
SELECT primary_type, indicator, count(x) AS months,
       CASE WHEN min(x) < max(x) AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN covar_pop(y, x) / (stddev_pop(x) * stddev_pop(y) FILTER (x IS NOT NULL)) END AS correlation,
       CASE WHEN min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) END AS slope
FROM points GROUP BY primary_type, indicator
