-- Every power series at once: the grid's, each feeder's, and the grid's on earlier run dates.
WITH runs AS (
    SELECT make_date(2025, m, d) AS run_date FROM range(1, 13) months(m), range(4, 6) days(d)
), energy AS (
    SELECT 'grid' AS series, NULL AS depart, DATE '2026-01-04' AS run_date, date_mois, energie
    FROM $delivered_energy
    UNION ALL
    SELECT 'feeder', depart, DATE '2026-01-04', date_mois, energie
    FROM $delivered_energy WHERE depart IS NOT NULL
    UNION ALL
    SELECT 'replay', NULL, run_date, date_mois, energie FROM $history_rows, runs
    UNION ALL
    SELECT 'replay', NULL, run_date, date_releve::DATE, energie_livree FROM $raw_readings, runs
    WHERE year(date_releve) >= 2025 AND (date_saisie IS NULL OR date_saisie < run_date)
), months AS (
    SELECT series, depart, run_date, date_trunc('month', date_mois)::DATE AS month,
           coalesce(sum(energie), 0) AS energie,
           max(IF(energie IS NULL, 0, 24 * day(last_day(date_mois)))) AS hours
    FROM energy GROUP BY ALL
), without_current AS (
    SELECT * FROM months
    QUALIFY NOT (month = max(month) OVER (PARTITION BY series, depart, run_date)
                 AND month = date_trunc('month', run_date))
), kept AS (
    SELECT *, energie / nullif(hours, 0) / 1000 AS pmoym FROM without_current
    QUALIFY NOT (month = max(month) OVER (PARTITION BY series, depart, run_date)
                 AND day(run_date) < 5 AND month + INTERVAL 1 MONTH = date_trunc('month', run_date))
), last_kept AS (
    SELECT * FROM kept QUALIFY month = max(month) OVER (PARTITION BY series, depart, run_date)
), extended AS (
    SELECT *, false AS carried_forward FROM kept
    UNION ALL
    SELECT series, depart, run_date, (month + to_months(ahead))::DATE, energie,
           24 * day(last_day(month + to_months(ahead))), pmoym, true
    FROM last_kept, (VALUES (1), (2)) steps(ahead)
)
SELECT series, depart, run_date, year(month)::INT AS annee, month(month)::INT AS mois, energie,
       hours::INT AS nombre_heures, sum(energie) OVER so_far AS energie_cumul,
       (sum(hours) OVER so_far)::BIGINT AS nbh_cumul,
       energie / 744 / 1000 AS pmoyj, energie / 672 / 1000 AS pmoyh, pmoym,
       energie_cumul / nullif(nbh_cumul, 0) / 1000 AS pmoya, carried_forward
FROM extended
WINDOW so_far AS (PARTITION BY series, depart, run_date, year(month) ORDER BY month)
