SELECT ouvrage, date_heure_debut, typologie FROM $all_events
