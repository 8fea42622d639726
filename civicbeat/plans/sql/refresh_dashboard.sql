, once AS (SELECT DISTINCT * FROM clean_incidents),
sheet_rows AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS day, 1 AS incident, NULL AS temp, NULL AS grad_rate,
         NULL AS unemployment_rate FROM once
  UNION ALL
  SELECT full_date, NULL, temp, grad_rate, unemployment_rate FROM model_rows
  WHERE table_name <> 'incident_fact' AND full_date BETWEEN DATE '2011-01-01' AND DATE '2019-12-31'
)
SELECT 'arrest_rate', NULL::DATE, district, NULL::DOUBLE, NULL::DOUBLE, NULL, NULL::BIGINT,
       100.0::DOUBLE * count(*) FILTER (arrest) / count(*) FROM once GROUP BY district
UNION ALL
SELECT 'temperature', date_trunc('month', day)::DATE, NULL, NULL, NULL, NULL, count(incident), max(temp)
FROM sheet_rows GROUP BY 2
UNION ALL
SELECT 'map', NULL, district, latitude, longitude, block, count(*), NULL
FROM once GROUP BY district, latitude, longitude, block
UNION ALL
SELECT 'graduation', date_trunc('year', day)::DATE, NULL, NULL, NULL, NULL, count(incident), max(grad_rate)
FROM sheet_rows GROUP BY 2
UNION ALL
SELECT 'unemployment', date_trunc('month', day)::DATE, NULL, NULL, NULL, NULL, count(incident),
       max(unemployment_rate)
FROM sheet_rows GROUP BY 2
