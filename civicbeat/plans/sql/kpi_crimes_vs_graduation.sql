SELECT date_trunc('year', full_date)::DATE AS year_start, count(code_id) AS crime_count, max(grad_rate) AS grad_rate
FROM model_rows
WHERE full_date BETWEEN DATE '2011-01-01' AND DATE '2019-12-31'
GROUP BY 1
