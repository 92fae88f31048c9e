SELECT *, coalesce(epoch_us(date_heure_fin) - epoch_us(date_heure_debut), 0) / 1e6 AS seconds
FROM $event_spans
