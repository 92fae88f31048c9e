SELECT *, year(date)::INT AS annee, date_trunc('week', date)::DATE AS debut_semaine,
       date_trunc('month', date)::DATE AS debut_mois, strftime(date, '%Y%m') AS annee_mois,
       strftime(date, '%Y-%m') AS mois, strftime(date, '%b') AS mois_mmm,
       month(date)::INT AS num_mois, strftime(date, '%b-%y') AS mois_mmm_aa,
       strftime(date, '%V') AS numsem_iso, annee AS annee_iso,
       (debut_semaine - min(debut_semaine) OVER ()) // 7 + 1 AS rg_semaine,
       strftime(date, 'Sem %V') AS semaine, date_trunc('year', date)::DATE AS yearstart,
       isodow(yearstart)::INT AS yearstartday, strftime(date, '%Y - S %V') AS semaine_full
FROM $all_events
