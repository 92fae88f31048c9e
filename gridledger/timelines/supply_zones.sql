WITH RECURSIVE supplies AS (
    SELECT libelle_ouvrage AS substation, libelle_depart AS feeder, sum(energie_livree) AS kwh
    FROM $raw_readings WHERE libelle_ouvrage IS NOT NULL GROUP BY ALL
), links AS (
    SELECT DISTINCT a.substation, b.substation AS other
    FROM supplies a JOIN supplies b USING (feeder)
), reached(poste_source, substation) AS (
    SELECT DISTINCT substation, substation FROM supplies
    UNION
    SELECT poste_source, other FROM reached JOIN links USING (substation)
)
SELECT poste_source, min(substation) AS zone_name, count(DISTINCT substation) AS zone_size,
       coalesce(sum(kwh), 0) AS zone_kwh
FROM reached JOIN supplies USING (substation)
GROUP BY ALL
