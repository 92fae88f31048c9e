SELECT source_table, poste_nom_site, year(date_heure_debut)::INT AS annee, count(*) AS compared,
       sum(energie_non_dist / 1000) AS source_mwh,
       sum(puissance_coupee * (epoch_us(date_heure_fin) - epoch_us(date_heure_debut)) / 3.6e12)
           AS recomputed_mwh,
       source_mwh / nullif(recomputed_mwh, 0) AS ratio
FROM (SELECT DISTINCT * EXCLUDE (date_saisie) FROM $raw_events)
WHERE year(date_heure_debut) >= 2020 AND date_heure_fin IS NOT NULL
  AND puissance_coupee IS NOT NULL AND energie_non_dist IS NOT NULL
GROUP BY 1, 2, 3
