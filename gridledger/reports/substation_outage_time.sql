WITH energy AS (
    SELECT poste_source AS poste, debut_mois, sum(energie) AS energie
    FROM $energy_readings GROUP BY ALL
), outages AS (
    SELECT poste, debut_mois, count(*) AS n, sum(end_kwh_2) AS kwh FROM $event_calendar GROUP BY ALL
)
SELECT poste, debut_mois, energie, coalesce(n, 0) AS events, coalesce(kwh, 0) AS counted_kwh,
       60 * counted_kwh / (nullif(energie, 0) / 672) AS tmc_minutes
FROM energy FULL JOIN outages USING (poste, debut_mois)
WHERE poste IS NOT NULL
