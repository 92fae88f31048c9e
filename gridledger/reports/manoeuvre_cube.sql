WITH works AS (
    SELECT year(date_heure_debut)::INT AS annee, nom_abrege_d, trim(nature, $whitespace) AS nature,
           niveau_tension, puissance_coupee,
           coalesce(epoch_us(date_heure_fin) - epoch_us(date_heure_debut), 0) / 3.6e9 AS hours
    FROM (SELECT DISTINCT * FROM $manoeuvre_extract)
)
SELECT annee, grouping(nom_abrege_d, nature, niveau_tension)::INT AS summed_over,
       nom_abrege_d, nature, niveau_tension, count(*) AS operations, sum(hours) AS outage_hours,
       coalesce(sum(puissance_coupee * hours / 1000), 0) AS end_mwh
FROM works
GROUP BY annee, CUBE (nom_abrege_d, nature, niveau_tension)
