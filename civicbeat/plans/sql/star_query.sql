SELECT m.year, c.primary_type, count(m.code_id) AS incidents, count(CASE WHEN m.arrest THEN 1 END) AS arrests,
       CASE WHEN count(m.arrest) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(CASE WHEN m.arrest THEN 1 END) / count(m.arrest) END AS percentage_arrested
FROM model_rows m JOIN crime_code_dim c ON m.code_id = c.code_id
WHERE m.day_is_weekday = 1
GROUP BY m.year, c.primary_type
