SELECT date_trunc('month', full_date)::DATE AS month_start, count(code_id) AS crime_count, max(temp) AS max_temp
FROM model_rows
WHERE full_date BETWEEN DATE '2015-01-01' AND DATE '2019-12-31'
GROUP BY 1
