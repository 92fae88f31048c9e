WITH days AS (
    SELECT depart, date, max(energie_livree) AS kwh FROM $usable_readings GROUP BY ALL
), calendar AS (
    SELECT depart, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY depart
), islands AS (
    SELECT *, date - (row_number() OVER (PARTITION BY depart, kwh ORDER BY date))::INT AS island
    FROM calendar LEFT JOIN days USING (depart, date)
)
SELECT depart, min(date) AS first_date, max(date) AS last_date,
       IF(kwh IS NULL, 'missing', 'stuck') AS fault, count(*) AS day_count, kwh AS stuck_kwh
FROM islands
GROUP BY depart, kwh, island
HAVING day_count >= 3
