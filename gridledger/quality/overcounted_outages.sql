SELECT debut_mois, count(*) AS reported_rows, count(*) FILTER (costliest) AS outages,
       coalesce(sum(tmc_mm_pmoyh), 0) AS reported_tmc,
       coalesce(sum(tmc_mm_pmoyh) FILTER (costliest), 0) AS tmc_counted_once,
       1 - tmc_counted_once / nullif(reported_tmc, 0) AS overcounted_share
FROM (SELECT *, ouvrage IS NULL OR 1 = row_number() OVER (
                    PARTITION BY typologie, ouvrage, date_heure_debut
                    ORDER BY tmc_mm_pmoyh DESC NULLS LAST) AS costliest
      FROM $outage_fact)
GROUP BY debut_mois
