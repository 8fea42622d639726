SELECT * FROM fact_graduation
