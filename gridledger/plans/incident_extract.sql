SELECT nom_abrege_d AS dr, poste_nom_site AS poste_source, date_heure_debut, date_heure_fin,
       nom_expl AS ouvrage, imputation, puissance_coupee,
       date_sub('minute', date_heure_debut, date_heure_fin) AS duree_incident,
       energie_non_dist / 1000 AS end_mwh, signalisation, lieu_defaut_hta, reen_mode,
       rtrim(resp_incident, $whitespace) AS respo, origine, cause
FROM $decode_incident_codes
WHERE year(date_heure_debut) >= 2020
