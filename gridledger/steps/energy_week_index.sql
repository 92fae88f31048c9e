SELECT depart, date_mois, rg_semaine FROM $energy_readings
