SELECT nom_expl, date_heure_debut FROM $raw_events
