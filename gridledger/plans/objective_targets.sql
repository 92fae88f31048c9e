SELECT *,
       CASE WHEN debut_mois IS NOT NULL AND objectif_tmc IS NOT NULL
            THEN sum(objectif_tmc) OVER (PARTITION BY year(debut_mois) ORDER BY ligne)
       END AS cumul_obj_tmc,
       round_even(cumul_obj_tmc, 0) AS obj_tmc
FROM (SELECT * REPLACE (IF(isnan(objectif_tmc), NULL, objectif_tmc) AS objectif_tmc)
      FROM tmc_objectives)
