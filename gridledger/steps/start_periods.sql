SELECT *, date_trunc('week', date_heure_debut)::DATE AS debut_semaine,
       date_trunc('month', date_heure_debut)::DATE AS debut_mois,
       date_trunc('year', date_heure_debut)::DATE AS yearstart
FROM $event_starts
