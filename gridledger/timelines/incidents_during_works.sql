SELECT i.*, count(*) AS works, count(*) FILTER (w.nom_expl = i.nom_expl) AS works_same_asset,
       max(w.date_heure_debut) AS latest_work_start
FROM (SELECT DISTINCT poste_nom_site, nom_expl, date_heure_debut FROM incidents) i
JOIN (SELECT DISTINCT poste_nom_site, nom_expl, date_heure_debut, date_heure_fin FROM manoeuvres) w
    ON w.poste_nom_site = i.poste_nom_site
   AND w.date_heure_debut <= i.date_heure_debut AND i.date_heure_debut < w.date_heure_fin
WHERE i.nom_expl IS NOT NULL AND w.nom_expl IS NOT NULL
GROUP BY ALL
