SELECT * FROM grid_series
