SELECT * FROM extract_weather
