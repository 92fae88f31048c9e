SELECT libelle_depart AS depart, date_releve::DATE AS date, date_releve, energie_livree, date_saisie
FROM $raw_readings
WHERE libelle_depart IS NOT NULL AND date_releve IS NOT NULL AND energie_livree IS NOT NULL
