WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY date_heure_debut, nom_expl) AS id
    FROM incidents WHERE nom_expl IS NOT NULL AND date_heure_debut IS NOT NULL
), places AS (
    SELECT id, date_heure_debut AS starts, 's' || poste_nom_site AS place FROM numbered
    UNION
    SELECT id, date_heure_debut, 'l' || lieu_defaut_hta FROM numbered
    WHERE trim(lieu_defaut_hta, $whitespace) <> ''
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM places a JOIN places b USING (place)
    WHERE b.starts BETWEEN a.starts - INTERVAL 10 MINUTE AND a.starts + INTERVAL 10 MINUTE
), reached(origin, id) AS (
    SELECT DISTINCT id, id FROM numbered
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)
), named AS (
    SELECT DISTINCT id, nom_expl, date_heure_debut FROM numbered
)
SELECT i.nom_expl, i.date_heure_debut, r.date_heure_debut AS root_start, r.nom_expl AS root_asset,
       cascade_size
FROM (SELECT origin, min(id) AS root, count(*) AS cascade_size FROM reached GROUP BY ALL)
JOIN named i ON i.id = origin
JOIN named r ON r.id = root
