SELECT e.*, cumul_obj_tmc, obj_tmc FROM $event_calendar e JOIN $objective_targets USING (debut_mois)
