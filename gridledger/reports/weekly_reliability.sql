WITH outages AS $outage_fact, mondays AS (
    SELECT unnest(generate_series(min(debut_semaine), max(debut_semaine), INTERVAL 7 DAY))::DATE
           AS debut_semaine
    FROM outages
)
SELECT segment, debut_semaine,
       count(*) FILTER (typologie = 'incident') AS incident_count,
       coalesce(sum(tmc_mm_pmoyh) FILTER (typologie = 'incident'), 0) AS incident_tmc,
       count(*) FILTER (typologie = 'Manoeuvre') AS manoeuvre_count,
       coalesce(sum(tmc_mm_pmoyh) FILTER (typologie = 'Manoeuvre'), 0) AS manoeuvre_tmc,
       coalesce(sum(end_mwh_2), 0) AS counted_mwh
FROM (SELECT * FROM (SELECT DISTINCT segment FROM outages), mondays)
LEFT JOIN outages USING (segment, debut_semaine)
GROUP BY ALL
