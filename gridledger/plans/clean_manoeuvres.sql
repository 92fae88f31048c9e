SELECT date_heure_debut,
       coalesce(epoch_us(date_heure_fin) - epoch_us(date_heure_debut), 0) / 6e7 AS duree,
       trim(imputation, $whitespace) AS imputation, puissance_coupee * duree / 60 AS end_kwh,
       IF(duree <= 3, 0, end_kwh) AS end_kwh_2, puissance_coupee, nature AS nature_manoeuvre,
       nom_expl AS ouvrage, poste_nom_site AS poste, date_heure_debut::DATE AS date,
       DATE '1900-01-01' + date_trunc('second', date_heure_debut)::TIME AS heure,
       'Manoeuvre' AS typologie
FROM (SELECT DISTINCT * FROM $manoeuvre_extract)
WHERE imputation IS NOT NULL AND resp_end IS NOT NULL
