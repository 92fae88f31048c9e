SELECT *, isodow(date_trunc('year', date_heure_debut))::INT AS yearstartday FROM $event_starts
