SELECT * FROM $month_hours ORDER BY debut_mois DESC LIMIT 5
