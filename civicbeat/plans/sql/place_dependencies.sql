, columns_of AS (
  SELECT unnest(['location_description', 'community_area', 'district', 'ward', 'beat', 'block',
                 'latitude', 'longitude', 'x_coordinate', 'y_coordinate']) AS name, unnest(range(10)) AS place
), bits AS (SELECT name, place, CAST(2 ** (9 - place) AS BIGINT) AS bit FROM columns_of
), sizes AS (  -- how many different rows each set of columns has
  SELECT 1023 - g AS members, count(*) AS n FROM (
    SELECT grouping(location_description, community_area, district, ward, beat, block,
                    latitude, longitude, x_coordinate, y_coordinate) AS g
    FROM location_dim
    GROUP BY CUBE (location_description, community_area, district, ward, beat, block,
                   latitude, longitude, x_coordinate, y_coordinate))
  GROUP BY g
), determined AS (
  SELECT b.name AS dependent, s.members
  FROM bits b JOIN sizes s ON s.members & b.bit = 0 JOIN sizes t ON t.members = s.members | b.bit AND t.n = s.n
  UNION ALL
  SELECT NULL, members FROM sizes WHERE n = (SELECT count(*) FROM location_dim)
), minimal AS (
  SELECT * FROM determined d WHERE NOT EXISTS (
    SELECT 1 FROM determined e, bits b
    WHERE e.dependent IS NOT DISTINCT FROM d.dependent AND d.members & b.bit <> 0 AND e.members = d.members - b.bit)
)
SELECT dependent, coalesce(list(name ORDER BY place) FILTER (name IS NOT NULL), []) AS determinants
FROM minimal LEFT JOIN bits ON members & bit <> 0
GROUP BY dependent, members
