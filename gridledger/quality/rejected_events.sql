WITH checked AS (
    SELECT source_table,
           CASE WHEN date_heure_debut IS NULL THEN 'no_start'
                WHEN year(date_heure_debut) < 2020 THEN 'before_2020'
                WHEN source_table = 'incidents'
                 AND (signalisation IN (SELECT code_signal FROM signal_codes)
                      AND cause IN (SELECT code_cause FROM cause_codes)
                      AND code_origine_bcc IN (SELECT code_origine_bcc FROM origin_codes))
                     IS NOT TRUE THEN 'unknown_code'
                WHEN imputation IS NULL THEN 'no_imputation'
                WHEN source_table = 'manoeuvres' AND resp_end IS NULL THEN 'no_resp_end'
                WHEN (date_trunc('month', date_heure_debut)::DATE
                      IN (SELECT debut_mois FROM tmc_objectives)) IS NOT TRUE THEN 'no_objective'
                WHEN (trim(imputation, $whitespace)
                      IN (SELECT imputation FROM $structure_dimension WHERE segment IS NOT NULL))
                     IS NOT TRUE THEN 'no_segment'
           END AS reason,
           date_heure_debut, nom_expl, imputation, puissance_coupee
    FROM $raw_events
)
SELECT * FROM checked WHERE reason IS NOT NULL
