, placed AS (
  SELECT unique_key, primary_type, x_coordinate AS x, y_coordinate AS y, date FROM current_incidents
  WHERE x_coordinate IS NOT NULL AND NOT isnan(x_coordinate) AND y_coordinate IS NOT NULL
    AND NOT isnan(y_coordinate) AND NOT (x_coordinate = 0 AND y_coordinate = 0)
)
SELECT a.unique_key, count(b.unique_key) AS forerunners, max(b.date) AS last_before
FROM placed a LEFT JOIN placed b
  ON a.primary_type = b.primary_type AND b.date < a.date AND b.date >= a.date - INTERVAL 336 HOUR
 AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000
GROUP BY a.unique_key
