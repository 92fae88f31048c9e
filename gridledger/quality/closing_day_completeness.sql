WITH closings AS (
    SELECT date_trunc('month', date_releve)::DATE AS date_mois, d::INT AS close_day, energie_livree,
           date_mois + INTERVAL 1 MONTH + to_days(close_day - 1) AS closes_at,
           coalesce(date_saisie < closes_at, true) AS known
    FROM $recent_readings, range(1, 29) days(d)
)
SELECT date_mois, close_day, count(*) FILTER (known) AS readings_known, count(*) AS readings,
       coalesce(sum(energie_livree) FILTER (known), 0) AS kwh_known,
       coalesce(sum(energie_livree), 0) AS kwh, kwh_known / nullif(kwh, 0) AS share_known
FROM closings
WHERE closes_at <= DATE '2026-01-04'
GROUP BY date_mois, close_day
