WITH mentions(lookup_table, key_text, listed) AS (
    SELECT 'signal_codes', code_signal::VARCHAR, true FROM signal_codes
    UNION ALL SELECT 'cause_codes', code_cause::VARCHAR, true FROM cause_codes
    UNION ALL SELECT 'origin_codes', code_origine_bcc::VARCHAR, true FROM origin_codes
    UNION ALL SELECT 'tmc_objectives', debut_mois::VARCHAR, true FROM tmc_objectives
    UNION ALL SELECT 'unit_structures', trim(imputation, $whitespace), true FROM unit_structures
    UNION ALL SELECT 'signal_codes', signalisation::VARCHAR, false FROM incidents
    UNION ALL SELECT 'cause_codes', cause::VARCHAR, false FROM incidents
    UNION ALL SELECT 'origin_codes', code_origine_bcc::VARCHAR, false FROM incidents
    UNION ALL SELECT 'tmc_objectives', strftime(date_heure_debut, '%Y-%m-01'), false
              FROM $raw_events
    UNION ALL SELECT 'unit_structures', trim(imputation, $whitespace), false FROM $raw_events
)
SELECT lookup_table, key_text, count(*) FILTER (listed) AS lookup_rows,
       count(*) FILTER (NOT listed) AS event_rows,
       CASE WHEN lookup_rows = 0 THEN 'missing' WHEN lookup_rows > 1 THEN 'repeated'
            WHEN event_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM mentions
WHERE key_text IS NOT NULL
GROUP BY 1, 2
