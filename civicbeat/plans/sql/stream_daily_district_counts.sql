SELECT CAST(timezone('UTC', date) AS DATE) AS day, district, count(*) AS incidents,
       count(CASE WHEN arrest THEN 1 END) AS arrests
FROM current_incidents GROUP BY 1, 2
