, dated AS (
  SELECT *, latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
            OR x_coordinate IS NULL OR isnan(x_coordinate) OR y_coordinate IS NULL OR isnan(y_coordinate) AS lost
  FROM current_incidents
  WHERE date >= TIMESTAMPTZ '2011-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2020-01-01 00:00:00+00'
),
positions AS (
  SELECT block, beat, latitude AS la, longitude AS lo, x_coordinate AS xc, y_coordinate AS yc
  FROM dated WHERE NOT lost GROUP BY block, beat, la, lo, xc, yc
  QUALIFY row_number() OVER (PARTITION BY block, beat ORDER BY count(*) DESC, la, lo, xc, yc) = 1
),
districts AS (
  SELECT block, beat, district AS d FROM dated WHERE district IS NOT NULL GROUP BY block, beat, d
  QUALIFY row_number() OVER (PARTITION BY block, beat ORDER BY count(*) DESC, d) = 1
),
wards AS (
  SELECT block, beat, ward AS w FROM dated WHERE ward IS NOT NULL GROUP BY block, beat, w
  QUALIFY row_number() OVER (PARTITION BY block, beat ORDER BY count(*) DESC, w) = 1
),
communities AS (
  SELECT block, beat, community_area AS c FROM dated WHERE community_area IS NOT NULL GROUP BY block, beat, c
  QUALIFY row_number() OVER (PARTITION BY block, beat ORDER BY count(*) DESC, c) = 1
)
SELECT unique_key, arrest, domestic, description, primary_type, fbi_code, location_description,
       coalesce(community_area, c), coalesce(district, d), coalesce(ward, w), beat, block,
       CASE WHEN lost AND la IS NOT NULL THEN la ELSE latitude END,
       CASE WHEN lost AND la IS NOT NULL THEN lo ELSE longitude END,
       CASE WHEN lost AND la IS NOT NULL THEN xc ELSE x_coordinate END,
       CASE WHEN lost AND la IS NOT NULL THEN yc ELSE y_coordinate END, date,
       (lost AND la IS NOT NULL) OR (district IS NULL AND d IS NOT NULL) OR (ward IS NULL AND w IS NOT NULL)
       OR (community_area IS NULL AND c IS NOT NULL)
FROM dated LEFT JOIN positions USING (block, beat) LEFT JOIN districts USING (block, beat)
     LEFT JOIN wards USING (block, beat) LEFT JOIN communities USING (block, beat)
