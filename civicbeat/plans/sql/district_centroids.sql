SELECT district, count(*) AS incidents, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       sum(ward) AS sum_ward
FROM fact_union f JOIN location_dim l ON f.location_id = l.location_id
GROUP BY district
