SELECT * FROM extract_incidents
