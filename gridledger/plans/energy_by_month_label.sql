SELECT strftime(date_mois, '%b-%y') AS mois_mmm_aa, coalesce(sum(energie), 0) AS energie_mois
FROM $delivered_energy
GROUP BY ALL
