SELECT ouvrage, date_heure_debut, end_mwh_2, pmoyh, pmoyj, COLUMNS('^tmc_') FROM $outage_metrics
