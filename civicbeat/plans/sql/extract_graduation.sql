SELECT * FROM extract_graduation
