SELECT nom_expl, date_heure_debut, date_releve, energie_livree, energie_livree / 24 AS mean_kw
FROM (SELECT DISTINCT nom_expl, date_heure_debut FROM incidents
      WHERE nom_expl IS NOT NULL AND date_heure_debut IS NOT NULL)
LEFT JOIN $usable_readings
    ON depart = nom_expl
   AND date_releve BETWEEN date_heure_debut - INTERVAL 168 HOUR AND date_heure_debut
QUALIFY 1 = row_number() OVER (
    PARTITION BY nom_expl, date_heure_debut
    ORDER BY date_releve DESC, date_saisie DESC NULLS LAST, energie_livree DESC)
