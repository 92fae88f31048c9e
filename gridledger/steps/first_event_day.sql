SELECT min(date) AS first_day FROM $all_events
