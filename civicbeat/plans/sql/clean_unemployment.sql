SELECT * FROM clean_unemployment
