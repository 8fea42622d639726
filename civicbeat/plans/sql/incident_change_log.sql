SELECT unique_key, deliveries, versions, first_v.u AS first_updated_on, last_v.u AS last_updated_on,
       first_v.a IS DISTINCT FROM last_v.a AS arrest_changed,
       first_v.i IS DISTINCT FROM last_v.i OR first_v.p IS DISTINCT FROM last_v.p
         OR first_v.d IS DISTINCT FROM last_v.d OR first_v.f IS DISTINCT FROM last_v.f AS offence_changed
FROM (
  SELECT unique_key, count(*) AS deliveries, count(DISTINCT updated_on) AS versions,
         min({'u': updated_on, 'a': arrest, 'i': iucr, 'p': primary_type, 'd': description, 'f': fbi_code}) AS first_v,
         max({'u': updated_on, 'a': arrest, 'i': iucr, 'p': primary_type, 'd': description, 'f': fbi_code}) AS last_v
  FROM incident_records GROUP BY unique_key HAVING count(*) > 1
)
