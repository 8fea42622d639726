SELECT series_id, CAST(substr(period, 1, 4) AS BIGINT) AS year,
       max(CASE WHEN is_annual THEN value END) AS published_annual,
       count(CASE WHEN NOT is_annual THEN value END) AS months,
       avg(CASE WHEN NOT is_annual THEN value END) AS monthly_mean,
       max(CASE WHEN is_annual THEN value END) - avg(CASE WHEN NOT is_annual THEN value END) AS difference
FROM (
  SELECT series_id, period, substr(period, 6, 2) = '13' AS is_annual,
         max({'r': released_at, 'v': value}).v AS value
  FROM labor_valid GROUP BY series_id, period
) GROUP BY 1, 2
