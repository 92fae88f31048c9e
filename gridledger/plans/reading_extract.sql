SELECT libelle_direction AS dr, libelle_ouvrage AS poste_source, libelle_depart AS depart_el,
       date_releve::DATE AS date, energie_livree
FROM $raw_readings
WHERE year(date_releve) >= 2025
ORDER BY date_releve DESC
