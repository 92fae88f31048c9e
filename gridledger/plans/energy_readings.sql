SELECT *, date_trunc('month', date_mois)::DATE AS debut_mois,
       strftime(date_mois, '%V') AS numsem_iso, annee AS annee_iso,
       strftime(date_mois, '%b') AS mois_mmm, strftime(date_mois, '%b-%y') AS mois_mmm_aa,
       (date_mois - min(date_mois) OVER ()) // 7 + 1 AS rg_semaine,
       strftime(date_mois, '%Y - S %V') AS num_sem, month(date_mois)::INT AS num_mois,
       strftime(date_mois, '%Y-%m') AS mois
FROM $delivered_energy
