SELECT * FROM kpi_crimes_by_location
