SELECT date_mois, energie, depart, poste_source,
       IF(energie IS NULL, 0, 24 * day(last_day(date_mois)))::INT AS nombre_heures,
       coalesce(sum(energie) OVER (PARTITION BY mois_mmm_aa), 0) AS energie_mois,
       energie_mois / nullif(nombre_heures, 0) AS pmoym
FROM $energy_readings
