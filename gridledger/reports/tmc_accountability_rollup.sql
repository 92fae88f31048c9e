WITH tiers AS (
    SELECT annee,
           CASE grouping(segment, groupement, imputation)
                WHEN 7 THEN 'year' WHEN 3 THEN 'segment' WHEN 1 THEN 'group' ELSE 'unit'
           END AS tier,
           segment, groupement, imputation, count(*) AS events,
           coalesce(sum(end_mwh_2), 0) AS counted_mwh, coalesce(sum(tmc_mm_pmoyh), 0) AS tmc_minutes
    FROM $outage_fact
    GROUP BY annee, ROLLUP (segment, groupement, imputation)
)
SELECT t.*, t.counted_mwh / nullif(y.counted_mwh, 0) AS share_of_year
FROM tiers t JOIN tiers y ON y.annee = t.annee AND y.tier = 'year'
