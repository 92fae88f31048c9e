SELECT annee, month(date_mois)::INT AS mois, strftime(date_mois, '%b-%y') AS mois_mmm_aa,
       coalesce(sum(energie), 0) AS energie,
       max(IF(energie IS NULL, 0, 24 * day(last_day(date_mois))))::INT AS nombre_heures
FROM $delivered_energy
GROUP BY ALL
