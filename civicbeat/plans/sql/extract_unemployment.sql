SELECT * FROM extract_unemployment
