SELECT district, count(*) AS incidents, count(DISTINCT code_id) AS distinct_codes,
       count(DISTINCT f.location_id) AS distinct_locations
FROM fact_union f JOIN location_dim l ON f.location_id = l.location_id
GROUP BY district
