SELECT *, strftime(date_heure_debut, 'Sem %V') AS semaine,
       strftime(date_heure_debut, '%Y - S %V') AS semaine_full
FROM $event_starts
