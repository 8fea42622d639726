SELECT * FROM kpi_crimes_by_location
WHERE 6378137.0 * radians(longitude) BETWEEN -9755575.2261185329 AND -9753875.1307578292
  AND 6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) BETWEEN 5142500.6081899423 AND 5143839.1758383997
