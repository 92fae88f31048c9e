SELECT *, IF(energie IS NULL, 0, 24 * day(last_day(date_mois)))::INT AS nombre_heures
FROM $delivered_energy
