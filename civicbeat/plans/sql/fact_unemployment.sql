SELECT * FROM fact_unemployment
