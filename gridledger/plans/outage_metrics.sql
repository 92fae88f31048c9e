WITH events AS (
    SELECT * RENAME (end_kwh AS end_mwh, end_kwh_2 AS end_mwh_2)
    FROM (SELECT * REPLACE (end_kwh / 1000 AS end_kwh, end_kwh_2 / 1000 AS end_kwh_2)
          FROM $event_calendar)
)
SELECT e.*, cumul_obj_tmc, obj_tmc, energie, energie_cumul, pmoyj, pmoyh, pmoym, pmoya,
       energie / 1e6 AS energie_liv_gwh, energie_cumul / 1e6 AS energie_cum_liv_gwh,
       end_mwh_2 / nullif(pmoyh, 0) AS tmc_hh_pmoyh, end_mwh_2 / nullif(pmoyj, 0) AS tmc_hh_pmoyj,
       tmc_hh_pmoyh / 24 AS tmc_jj_pmoyh, tmc_hh_pmoyh * 60 AS tmc_mm_pmoyh,
       tmc_hh_pmoyj * 60 AS tmc_mm_pmoyj
FROM events e
JOIN $objective_targets t ON t.debut_mois = e.debut_mois
LEFT JOIN $monthly_power p ON p.annee = e.annee AND p.mois = e.num_mois
