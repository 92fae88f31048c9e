SELECT make_date(annee, mois, 1) AS debut_mois, energie, nombre_heures, carried_forward
FROM $power_series
WHERE series = 'grid'
