SELECT *, sum(energie) OVER so_far AS energie_cumul,
       (sum(nombre_heures) OVER so_far)::BIGINT AS nbh_cumul,
       energie_cumul / nullif(nbh_cumul, 0) / 1000 AS pmoya
FROM $month_hours
WINDOW so_far AS (PARTITION BY year(debut_mois) ORDER BY debut_mois)
