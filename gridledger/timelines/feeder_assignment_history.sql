WITH days AS (
    SELECT libelle_depart AS depart, date_releve::DATE AS date,
           first(libelle_ouvrage ORDER BY date_releve DESC, libelle_ouvrage) AS poste_source
    FROM meter_readings
    WHERE libelle_depart IS NOT NULL AND libelle_ouvrage IS NOT NULL AND date_releve IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT depart, min(date) AS valid_from, poste_source, count(*) AS days_read
    FROM (SELECT *, row_number() OVER (PARTITION BY depart ORDER BY date)
                    - row_number() OVER (PARTITION BY depart, poste_source ORDER BY date) AS island
          FROM days)
    GROUP BY depart, poste_source, island
)
SELECT depart, valid_from,
       lead(valid_from) OVER (PARTITION BY depart ORDER BY valid_from) AS valid_to,
       poste_source, days_read
FROM runs
