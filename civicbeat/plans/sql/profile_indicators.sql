SELECT feed, column_name, col_data_type, col_memory,
       100.0::DOUBLE * col_memory / sum(col_memory) OVER (PARTITION BY feed) AS pct_of_total_memory,
       non_null_values, 100.0::DOUBLE * non_null_values / count AS pct_of_non_nulls,
       count - non_null_values AS null_values, 100.0::DOUBLE - 100.0::DOUBLE * non_null_values / count AS pct_of_nulls,
       unique_values_count, count, mean, std, min, p25, p50, p75, max
FROM (
  SELECT 'weather' AS feed, 'temp' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS non_null_values, count(*) AS count, count(DISTINCT CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS unique_values_count, round_even((avg(CASE WHEN isnan(temp) THEN NULL ELSE temp END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(temp) THEN NULL ELSE temp END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(temp) THEN NULL ELSE temp END)) * 100, 0) / 100 AS min, round_even((quantile_cont(CASE WHEN isnan(temp) THEN NULL ELSE temp END::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(CASE WHEN isnan(temp) THEN NULL ELSE temp END::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(CASE WHEN isnan(temp) THEN NULL ELSE temp END::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(CASE WHEN isnan(temp) THEN NULL ELSE temp END)) * 100, 0) / 100 AS max FROM extract_weather
  UNION ALL SELECT 'weather' AS feed, 'prcp' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END) AS non_null_values, count(*) AS count, count(DISTINCT CASE WHEN isnan(prcp) THEN NULL ELSE prcp END) AS unique_values_count, round_even((avg(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END)) * 100, 0) / 100 AS min, round_even((quantile_cont(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END)) * 100, 0) / 100 AS max FROM extract_weather
  UNION ALL SELECT 'unemployment' AS feed, 'unemployment_rate' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END) AS non_null_values, count(*) AS count, count(DISTINCT CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END) AS unique_values_count, round_even((avg(CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END)) * 100, 0) / 100 AS min, round_even((quantile_cont(CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END)) * 100, 0) / 100 AS max FROM extract_unemployment
  UNION ALL SELECT 'graduation' AS feed, 'grad_rate' AS column_name, 'double' AS col_data_type, 8 * count(*) / 1048576.0::DOUBLE AS col_memory, count(CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END) AS non_null_values, count(*) AS count, count(DISTINCT CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END) AS unique_values_count, round_even((avg(CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END)) * 100, 0) / 100 AS mean, round_even((stddev_samp(CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END)) * 100, 0) / 100 AS std, round_even((min(CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END)) * 100, 0) / 100 AS min, round_even((quantile_cont(CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END::DOUBLE, 0.25)) * 100, 0) / 100 AS p25, round_even((quantile_cont(CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END::DOUBLE, 0.5)) * 100, 0) / 100 AS p50, round_even((quantile_cont(CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END::DOUBLE, 0.75)) * 100, 0) / 100 AS p75, round_even((max(CASE WHEN isnan(grad_rate) THEN NULL ELSE grad_rate END)) * 100, 0) / 100 AS max FROM extract_graduation
)
