-- Totals are compared in ten significant digits, so that equal sums tie.
SELECT annee, segment,
       (row_number() OVER (PARTITION BY annee, segment
                           ORDER BY printf('%.9e', counted_mwh)::DOUBLE DESC, ouvrage))::INT
           AS place,
       ouvrage, events, counted_mwh, tmc_minutes
FROM (SELECT annee, segment, ouvrage, count(*) AS events, sum(end_mwh_2) AS counted_mwh,
             coalesce(sum(tmc_mm_pmoyh), 0) AS tmc_minutes
      FROM $outage_fact WHERE ouvrage IS NOT NULL GROUP BY ALL)
WHERE counted_mwh > 0
QUALIFY place <= 10
