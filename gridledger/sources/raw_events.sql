-- Raw incidents and manoeuvres together.
SELECT 'incidents' AS source_table, * FROM $raw_incidents
UNION ALL BY NAME
SELECT 'manoeuvres' AS source_table, * FROM $raw_manoeuvres
