SELECT ouvrage, date, debut_semaine, rg_semaine FROM $event_calendar
