WITH incident_rows AS (
    SELECT * REPLACE (rtrim(resp_incident, $whitespace) AS resp_incident)
    FROM $decode_incident_codes
), source_rows AS (
    SELECT 'incident' AS kind, * FROM incident_rows
    UNION ALL BY NAME
    SELECT 'Manoeuvre' AS kind, * FROM $raw_manoeuvres WHERE resp_end IS NOT NULL
), both_runs AS (
    SELECT DISTINCT 'after' AS run, * EXCLUDE (date_saisie) FROM source_rows
    UNION ALL
    SELECT DISTINCT 'before', * EXCLUDE (date_saisie) FROM source_rows
    WHERE date_saisie IS NULL OR date_saisie < DATE '2025-07-05'
), events AS (
    SELECT run, date_trunc('month', date_heure_debut)::DATE AS debut_mois,
           trim(imputation, $whitespace) AS imputation,
           (epoch_us(date_heure_fin) - epoch_us(date_heure_debut)) / 6e7 AS minutes,
           IF(minutes > 3, puissance_coupee * minutes / 60 / 1000, 0) AS mwh
    FROM both_runs
    WHERE year(date_heure_debut) >= 2020 AND imputation IS NOT NULL
)
SELECT debut_mois, imputation, IF(bool_or(run = 'before'), 'restated', 'new') AS change_kind,
       count(*) FILTER (run = 'before') AS events_before,
       count(*) FILTER (run = 'after') AS events_after,
       coalesce(sum(mwh) FILTER (run = 'before'), 0) AS counted_mwh_before,
       coalesce(sum(mwh) FILTER (run = 'after'), 0) AS counted_mwh_after
FROM events
GROUP BY debut_mois, imputation
HAVING events_before <> events_after
