SELECT * FROM crime_code_dim
