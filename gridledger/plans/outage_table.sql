SELECT * RENAME (
    end_mwh AS "end (mwh)", cause_incident AS "cause incident",
    nature_manoeuvre AS "nature manoeuvre", debut_semaine AS "debut semaine",
    debut_mois AS "debut mois", annee_mois AS "annee-mois", mois_mmm AS "mois MMM",
    num_mois AS "NUM mois", mois_mmm_aa AS "mois MMM-AA", numsem_iso AS "NUMSEM ISO",
    annee_iso AS "annee ISO", rg_semaine AS "RG semaine", semaine_full AS "semaine FULL",
    cumul_obj_tmc AS "cumul obj tmc", obj_tmc AS "obj tmc", energie_cumul AS "energie_Cumul",
    pmoyj AS "PmoyJ", pmoyh AS "PmoyH", pmoym AS "PmoyM", pmoya AS "PmoyA",
    energie_liv_gwh AS "energie Liv (GWh)", energie_cum_liv_gwh AS "energie cum Liv (GWh)",
    tmc_hh_pmoyh AS "TMC hh (PmoyH)", tmc_hh_pmoyj AS "TMC hh (PmoyJ)",
    tmc_jj_pmoyh AS "TMC jj (PmoyH)", tmc_mm_pmoyh AS "TMC mm (PmoyH)",
    tmc_mm_pmoyj AS "TMC mm (PmoyJ)")
FROM $outage_fact
