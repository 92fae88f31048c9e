SELECT date_mois, energie, depart, poste_source, year(date_mois)::INT AS annee
FROM (SELECT DISTINCT * FROM $raw_history)
WHERE year(date_mois) >= 2020
