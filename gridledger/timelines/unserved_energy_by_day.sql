WITH days AS (
    SELECT *, unnest(range(date_heure_debut::DATE, date_heure_fin, INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT nom_abrege_d, nom_expl, date_heure_debut, date_heure_fin, puissance_coupee
          FROM $raw_events WHERE date_heure_fin > date_heure_debut)
), parts AS (
    SELECT *, (epoch_us(least(date_heure_fin, midnight + INTERVAL 1 DAY))
               - epoch_us(greatest(date_heure_debut, midnight))) / 3.6e9 AS hours
    FROM days
)
SELECT nom_abrege_d, midnight::DATE AS date, count(*) AS outages, sum(hours) AS outage_hours,
       coalesce(sum(puissance_coupee * hours / 1000), 0) AS end_mwh
FROM parts
GROUP BY ALL
