-- The load can only reach its peak at a start or at midnight.
WITH days AS (
    SELECT *, unnest(range(date_heure_debut::DATE, date_heure_fin, INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT nom_expl, date_heure_debut, date_heure_fin, puissance_coupee
          FROM $raw_events WHERE date_heure_fin > date_heure_debut AND puissance_coupee > 0)
), loads AS (
    SELECT midnight::DATE AS date, sum(ceil(puissance_coupee))::BIGINT AS peak_kw, peak_at,
           count(*) AS outages_at_peak
    FROM (SELECT DISTINCT midnight, greatest(midnight, date_heure_debut) AS peak_at FROM days)
    JOIN days USING (midnight)
    WHERE date_heure_debut <= peak_at AND peak_at < date_heure_fin
    GROUP BY ALL
)
SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY date ORDER BY peak_kw DESC, peak_at) = 1
