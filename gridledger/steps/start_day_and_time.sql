SELECT *, date_heure_debut::DATE AS date,
       DATE '1900-01-01' + date_trunc('second', date_heure_debut)::TIME AS heure
FROM $event_starts
