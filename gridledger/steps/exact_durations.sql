SELECT *, (epoch_us(date_heure_fin) - epoch_us(date_heure_debut)) / 6e7 AS minutes,
       minutes / 60 AS hours
FROM $event_spans
