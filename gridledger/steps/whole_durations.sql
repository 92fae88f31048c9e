SELECT *, date_sub('minute', date_heure_debut, date_heure_fin) AS minutes FROM $event_spans
