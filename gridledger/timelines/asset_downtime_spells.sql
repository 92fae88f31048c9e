WITH outages AS (
    SELECT DISTINCT nom_expl, date_heure_debut AS starts, date_heure_fin AS ends
    FROM $raw_events WHERE nom_expl IS NOT NULL AND date_heure_fin > date_heure_debut
), openings AS (
    SELECT DISTINCT nom_expl, starts AS spell_start FROM outages o
    WHERE NOT EXISTS (FROM outages b
                      WHERE b.nom_expl = o.nom_expl AND b.starts < o.starts AND b.ends >= o.starts)
)
SELECT o.nom_expl, spell_start, max(ends) AS spell_end, count(*) AS outages,
       (epoch_us(max(ends)) - epoch_us(spell_start)) / 6e7 AS down_minutes,
       sum(epoch_us(ends) - epoch_us(starts)) / 6e7 AS booked_minutes
FROM outages o ASOF JOIN openings p ON p.nom_expl = o.nom_expl AND p.spell_start <= o.starts
GROUP BY o.nom_expl, spell_start
