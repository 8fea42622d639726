SELECT district, latitude, longitude, block,
       CASE WHEN min(location_description) IS NULL THEN NULL
            WHEN min(location_description) = max(location_description) THEN min(location_description)
            ELSE '*' END AS place
FROM incident_rows
WHERE full_date BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
GROUP BY district, latitude, longitude, block
