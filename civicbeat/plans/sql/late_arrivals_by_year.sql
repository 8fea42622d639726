SELECT CAST(year(CAST(timezone('UTC', c.date) AS DATE)) AS BIGINT) AS year, count(*) AS incidents,
       count(CASE WHEN d > 30 THEN 1 END) AS late_incidents,
       100.0::DOUBLE * count(CASE WHEN d > 30 THEN 1 END) / count(*) AS pct_late,
       avg(d) AS avg_delay_days, max(d) AS max_delay_days
FROM (
  SELECT c.date, (epoch_us(f.first_seen) - epoch_us(c.date)) / 86400000000.0::DOUBLE AS d
  FROM current_incidents c
  JOIN (SELECT unique_key, min(updated_on) AS first_seen FROM incident_records GROUP BY 1) f USING (unique_key)
) c GROUP BY 1
