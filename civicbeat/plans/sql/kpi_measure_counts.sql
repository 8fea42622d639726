SELECT year, count(*) AS incidents,
       count(CASE WHEN code_id = 1001 THEN 1 END) AS code_1001,
       count(CASE WHEN code_id = 1002 THEN 1 END) AS code_1002,
       count(CASE WHEN arrest THEN 1 END) AS arrested,
       count(CASE WHEN NOT arrest THEN 1 END) AS not_arrested
FROM model_rows WHERE code_id IS NOT NULL GROUP BY year
