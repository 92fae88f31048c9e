SELECT nom_expl, date_heure_debut, date_saisie, date_heure_fin, puissance_coupee, imputation,
       min(date_saisie) OVER (PARTITION BY nom_expl, date_heure_debut) AS first_entered
FROM $raw_incidents
WHERE nom_expl IS NOT NULL AND date_heure_debut IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY nom_expl, date_heure_debut
    ORDER BY date_saisie DESC NULLS LAST, date_heure_fin DESC NULLS LAST,
             puissance_coupee DESC NULLS LAST, imputation DESC NULLS LAST)
