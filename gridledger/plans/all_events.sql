SELECT * FROM $clean_incidents
UNION ALL BY NAME
SELECT * REPLACE (trim(nature_manoeuvre, $whitespace) AS nature_manoeuvre) FROM $clean_manoeuvres
