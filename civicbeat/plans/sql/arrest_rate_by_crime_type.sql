SELECT primary_type, count(*) AS incidents, count(CASE WHEN arrest THEN 1 END) AS arrests,
       CASE WHEN count(arrest) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(CASE WHEN arrest THEN 1 END) / count(arrest) END AS percentage_arrested
FROM fact_union f JOIN crime_code_dim c ON f.code_id = c.code_id
GROUP BY primary_type
