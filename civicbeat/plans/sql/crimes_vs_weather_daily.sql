SELECT full_date, count(code_id) AS crime_count, max(temp) AS max_temp, max(prcp) AS max_prcp
FROM model_rows GROUP BY full_date
