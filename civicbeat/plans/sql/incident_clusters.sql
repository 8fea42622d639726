, spots AS (
  SELECT x_coordinate AS x, y_coordinate AS y, count(*) AS n, min(unique_key) AS first_id,
         CAST(floor(x_coordinate / 300) AS BIGINT) AS gx, CAST(floor(y_coordinate / 300) AS BIGINT) AS gy
  FROM current_incidents
  WHERE NOT isnan(x_coordinate) AND NOT isnan(y_coordinate) AND NOT (x_coordinate = 0 AND y_coordinate = 0)
  GROUP BY ALL
), steps AS (SELECT * FROM (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy)
), near AS (
  SELECT a.x, a.y, b.x AS bx, b.y AS by, b.n, (a.x - b.x) ** 2 + (a.y - b.y) ** 2 AS distance
  FROM spots a, steps s JOIN spots b ON b.gx = a.gx + s.dx AND b.gy = a.gy + s.dy
  WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 90000
), core AS (
  SELECT x, y, first_id FROM spots JOIN (SELECT x, y FROM near GROUP BY ALL HAVING sum(n) >= 20) USING (x, y)
), chains AS (
  WITH RECURSIVE reached(x, y, first_id) AS (
    SELECT x, y, first_id FROM core
    UNION
    SELECT n.bx, n.by, r.first_id FROM reached r JOIN near n USING (x, y) JOIN core c ON c.x = n.bx AND c.y = n.by
  )
  SELECT x, y, min(first_id) AS cluster_id FROM reached GROUP BY ALL
), border AS (
  SELECT n.x, n.y, min((n.distance, c.cluster_id)) AS closest
  FROM near n JOIN chains c ON c.x = n.bx AND c.y = n.by GROUP BY ALL
)
SELECT unique_key, coalesce(c.cluster_id, b.closest[2]) AS cluster_id, c.x IS NOT NULL AS is_core
FROM current_incidents i
JOIN spots s ON s.x = i.x_coordinate AND s.y = i.y_coordinate
LEFT JOIN chains c ON c.x = s.x AND c.y = s.y
LEFT JOIN border b ON b.x = s.x AND b.y = s.y
