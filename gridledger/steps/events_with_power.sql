SELECT e.*, energie, energie_cumul, pmoyj, pmoyh, pmoym, pmoya
FROM $event_calendar e LEFT JOIN $monthly_power p ON p.annee = e.annee AND p.mois = e.num_mois
