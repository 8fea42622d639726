, squares AS (
  SELECT CAST(year(timezone('UTC', date)) AS BIGINT) AS year, CAST(floor(x_coordinate / 1000) AS BIGINT) AS cell_x,
         CAST(floor(y_coordinate / 1000) AS BIGINT) AS cell_y, count(*) AS incidents
  FROM current_incidents
  WHERE NOT isnan(x_coordinate) AND NOT isnan(y_coordinate) AND NOT (x_coordinate = 0 AND y_coordinate = 0)
  GROUP BY ALL
), years AS (
  SELECT year, count(*) AS n, avg(incidents) AS m, stddev_pop(incidents) AS s, count(DISTINCT incidents) AS different
  FROM squares GROUP BY year
), sums AS (
  SELECT a.year, a.cell_x, a.cell_y, a.incidents, count(*) AS w, sum(b.incidents) AS t
  FROM squares a JOIN squares b ON a.year = b.year AND abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
  GROUP BY ALL
)
SELECT year, cell_x, cell_y, incidents,
       CASE WHEN w < n AND different > 1 THEN (t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score
FROM sums JOIN years USING (year)
