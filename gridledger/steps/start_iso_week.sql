SELECT *, strftime(date_heure_debut, '%V') AS numsem_iso FROM $event_starts
