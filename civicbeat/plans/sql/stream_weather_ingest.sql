SELECT station_id, CAST(date AS DATE) AS date,
       avg(CASE WHEN datatype_id = 'TOBS' THEN value / 10.0::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE END) AS temp,
       avg(CASE WHEN datatype_id = 'PRCP' THEN value / 25.4::DOUBLE END) AS prcp
FROM weather_readings
WHERE date IS NOT NULL
GROUP BY 1, 2
