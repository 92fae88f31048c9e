SELECT * EXCLUDE (date_saisie) FROM $raw_manoeuvres WHERE year(date_heure_debut) >= 2020
