SELECT ouvrage, date_heure_debut, cumul_obj_tmc, obj_tmc FROM $events_with_targets
