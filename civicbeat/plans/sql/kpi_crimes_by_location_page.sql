SELECT * FROM kpi_crimes_by_location WHERE district = 1
