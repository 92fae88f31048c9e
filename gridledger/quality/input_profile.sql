WITH cells AS (
    SELECT 'meter_readings' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM $raw_readings)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'energy_history', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM $raw_history)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'incidents', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM $raw_incidents)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'manoeuvres', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM $raw_manoeuvres)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, cell[1] = 'VARCHAR' AS is_text, cell[2] AS text, trim(text, $whitespace) AS bare
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS missing,
       count(DISTINCT text) AS distinct_values,
       IF(is_text, count(*) FILTER (bare = ''), NULL) AS blank,
       IF(is_text, count(*) FILTER (bare <> '' AND bare <> text), NULL) AS padded,
       IF(is_text, max(length(text)), NULL)::INT AS max_length
FROM typed
GROUP BY table_name, column_name, is_text
