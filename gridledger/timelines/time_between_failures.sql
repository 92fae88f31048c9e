WITH gaps AS (
    SELECT *,
           (epoch_us(starts) - epoch_us(lag(starts) OVER (PARTITION BY nom_expl ORDER BY starts)))
              / 3.6e9 AS gap
    FROM (SELECT DISTINCT nom_expl, date_heure_debut AS starts FROM incidents
          WHERE nom_expl IS NOT NULL AND year(date_heure_debut) >= 2020)
)
SELECT nom_expl, count(*) AS failures, min(starts) AS first_failure, max(starts) AS last_failure,
       avg(gap) AS mean_gap_hours, median(gap) AS median_gap_hours,
       count(*) FILTER (gap <= 72) AS quick_repeats
FROM gaps
GROUP BY ALL
