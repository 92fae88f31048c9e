WITH causes AS (
    SELECT year(date)::INT AS annee, cause_incident, count(*) AS incident_count,
           coalesce(sum(end_kwh_2 / 1000), 0) AS counted_mwh
    FROM $clean_incidents GROUP BY ALL
), placed AS (
    SELECT annee, cause_incident,
           (SELECT count(*) + 1 FROM causes o
            WHERE o.annee = c.annee
              AND IF(abs(o.counted_mwh - c.counted_mwh) <= 1e-9 * abs(c.counted_mwh),
                     coalesce(o.cause_incident < c.cause_incident, o.cause_incident IS NOT NULL),
                     o.counted_mwh > c.counted_mwh))::INT AS place,
           incident_count, counted_mwh
    FROM causes c
)
SELECT *, counted_mwh / nullif(sum(counted_mwh) OVER (PARTITION BY annee), 0) AS share,
       sum(counted_mwh) OVER (PARTITION BY annee ORDER BY place)
           / nullif(sum(counted_mwh) OVER (PARTITION BY annee), 0) AS cumulative_share
FROM placed
