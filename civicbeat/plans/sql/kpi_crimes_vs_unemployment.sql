SELECT * FROM kpi_crimes_vs_unemployment
