SELECT district,
       CASE WHEN count(arrest) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(CASE WHEN arrest THEN 1 END) / count(arrest) END AS percentage_arrested
FROM incident_rows
WHERE full_date BETWEEN DATE '2019-01-01' AND DATE '2019-02-01'
GROUP BY district
