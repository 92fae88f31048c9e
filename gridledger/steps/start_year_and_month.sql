SELECT *, year(date_heure_debut)::INT AS annee, month(date_heure_debut)::INT AS num_mois
FROM $event_starts
