SELECT * FROM clean_graduation
