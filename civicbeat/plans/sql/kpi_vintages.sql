SELECT m.as_of, m.month_start, count(i.unique_key) AS crime_count,
       100.0 * count(*) FILTER (WHERE i.arrest) / nullif(count(i.unique_key), 0) AS percentage_arrested,
       any_value(r.value) AS unemployment_rate
FROM (
  SELECT make_date(y, 1, 1) AS as_of, CAST(s AS DATE) AS month_start
  FROM range(2012, 2023) a(y), (SELECT unnest(generate_series(DATE '2011-01-01', DATE '2019-12-01', INTERVAL 1 MONTH)) AS s)
  WHERE s < make_date(y, 1, 1)
) m
LEFT JOIN (
  SELECT * FROM (
    SELECT make_date(y, 1, 1) AS as_of, r.* FROM incident_records r, range(2012, 2023) a(y)
    WHERE timezone('UTC', updated_on) <= make_date(y, 1, 1)
    QUALIFY row_number() OVER (PARTITION BY y, unique_key ORDER BY updated_on DESC) = 1
  )
  WHERE location_description IS NOT NULL AND description IS NOT NULL AND primary_type IS NOT NULL AND fbi_code IS NOT NULL
    AND block IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL AND community_area + district + ward + beat IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(x_coordinate) AND NOT isnan(y_coordinate)
) i ON i.as_of = m.as_of AND date_trunc('month', timezone('UTC', i.date)) = m.month_start
LEFT JOIN (
  SELECT make_date(y, 1, 1) AS as_of, period, CASE WHEN NOT isnan(value) THEN value END AS value FROM labor_series, range(2012, 2023) a(y)
  WHERE series_id = 'LAUCT9917000000000003' AND timezone('UTC', released_at) <= make_date(y, 1, 1)
  QUALIFY row_number() OVER (PARTITION BY y, period ORDER BY released_at DESC) = 1
) r ON r.as_of = m.as_of AND r.period = strftime(m.month_start, '%Y-%m')
GROUP BY m.as_of, m.month_start
