SELECT DISTINCT * FROM clean_incidents
