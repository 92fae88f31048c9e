WITH days AS (
    SELECT depart, date, avg(energie_livree) AS kwh FROM $usable_readings GROUP BY ALL
), calendar AS (
    SELECT depart, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY depart
)
SELECT c.depart, c.date, p.date AS previous_date, n.date AS next_date,
       p.kwh + (n.kwh - p.kwh) * (c.date - p.date) / (n.date - p.date) AS estimate_kwh
FROM (SELECT * FROM calendar ANTI JOIN days USING (depart, date)) c
ASOF JOIN days p ON p.depart = c.depart AND p.date < c.date
ASOF JOIN days n ON n.depart = c.depart AND n.date > c.date
