SELECT * FROM fact_weather
