SELECT nom_expl, date_heure_debut, date_heure_fin, puissance_coupee FROM $raw_events
