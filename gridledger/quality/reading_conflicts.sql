SELECT depart, date, count(*) AS readings, count(DISTINCT energie_livree) AS distinct_values,
       sum(energie_livree) AS summed_kwh,
       first(energie_livree ORDER BY date_saisie DESC NULLS LAST, energie_livree DESC) AS latest_kwh
FROM $usable_readings
GROUP BY ALL
HAVING readings >= 2
