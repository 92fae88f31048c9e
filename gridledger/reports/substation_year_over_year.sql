WITH months AS (
    SELECT poste, debut_mois, count(*) AS events, coalesce(sum(end_kwh_2 / 1000), 0) AS counted_mwh
    FROM $event_calendar WHERE poste IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(b.events, 0) AS events_last_year,
       coalesce(b.counted_mwh, 0) AS counted_mwh_last_year,
       m.counted_mwh / nullif(b.counted_mwh, 0) AS growth
FROM months m
LEFT JOIN months b ON b.poste = m.poste AND b.debut_mois + INTERVAL 12 MONTH = m.debut_mois
