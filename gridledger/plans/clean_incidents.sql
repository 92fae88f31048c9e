WITH timed AS (
    SELECT DISTINCT *,
           coalesce(epoch_us(date_heure_fin) - epoch_us(date_heure_debut), 0) / 6e7 AS minutes
    FROM $incident_extract
    WHERE imputation IS NOT NULL
)
SELECT date_heure_debut, duree_incident AS duree, trim(imputation, $whitespace) AS imputation,
       poste_source AS poste, ouvrage, puissance_coupee * minutes / 60 AS end_kwh,
       IF(minutes <= 3, 0, end_kwh) AS end_kwh_2, respo, puissance_coupee,
       cause AS cause_incident, signalisation, date_heure_debut::DATE AS date,
       DATE '1900-01-01' + date_trunc('second', date_heure_debut)::TIME AS heure,
       'incident' AS typologie
FROM timed
