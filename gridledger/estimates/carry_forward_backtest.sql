WITH months AS (
    SELECT poste_source, debut_mois, sum(energie) AS kwh FROM $energy_readings
    WHERE energie IS NOT NULL AND debut_mois < DATE '2025-12-01'
    GROUP BY ALL
)
SELECT poste_source, date_diff('month', b.debut_mois, a.debut_mois)::INT AS horizon,
       count(*) AS pairs, avg(abs(a.kwh - b.kwh)) AS mae_kwh,
       sqrt(avg((a.kwh - b.kwh) ** 2)) AS rmse_kwh,
       sum(abs(a.kwh - b.kwh)) / nullif(sum(abs(a.kwh)), 0) AS wape
FROM months a JOIN months b USING (poste_source)
WHERE horizon IN (1, 2)
GROUP BY ALL
