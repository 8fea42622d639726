SELECT * FROM labor_series
WHERE period IS NULL OR NOT regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-3])')
