SELECT nom_abrege_d, year(date_heure_debut)::INT AS annee, reen_mode, count(*) AS outages,
       count(*) FILTER (minutes <= 3) AS short_outages, quantile_cont(minutes, 0.5) AS p50_minutes,
       quantile_cont(minutes, 0.9) AS p90_minutes, quantile_cont(minutes, 0.99) AS p99_minutes,
       max(minutes) AS max_minutes
FROM (SELECT DISTINCT nom_abrege_d, nom_expl, reen_mode, date_heure_debut,
                      (epoch_us(date_heure_fin) - epoch_us(date_heure_debut)) / 6e7 AS minutes
      FROM incidents)
WHERE year(date_heure_debut) >= 2020 AND minutes >= 0
GROUP BY ALL
