SELECT *, strftime(date_heure_debut, '%b') AS mois_mmm,
       strftime(date_heure_debut, '%b-%y') AS mois_mmm_aa,
       strftime(date_heure_debut, '%Y-%m') AS mois, strftime(date_heure_debut, '%Y%m') AS annee_mois
FROM $event_starts
