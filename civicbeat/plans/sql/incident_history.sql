SELECT *, row_number() OVER w AS version_no, lead(updated_on) OVER w AS valid_to,
       lead(updated_on) OVER w IS NULL AS is_current
FROM (SELECT * FROM incident_records QUALIFY row_number() OVER (PARTITION BY unique_key, updated_on) = 1)
WINDOW w AS (PARTITION BY unique_key ORDER BY updated_on)
