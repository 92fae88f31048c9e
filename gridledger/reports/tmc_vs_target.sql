WITH months AS (
    SELECT debut_mois, count(*) AS events, coalesce(sum(tmc_mm_pmoyh), 0) AS tmc_minutes,
           max(cumul_obj_tmc) AS target_ytd
    FROM $outage_fact GROUP BY ALL
)
SELECT debut_mois, events, tmc_minutes,
       sum(tmc_minutes) OVER (PARTITION BY year(debut_mois) ORDER BY debut_mois) AS tmc_ytd,
       target_ytd, tmc_ytd / nullif(target_ytd, 0) AS target_used,
       tmc_ytd > target_ytd AS over_target
FROM months
