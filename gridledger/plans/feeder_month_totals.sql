SELECT depart, date_trunc('month', date_mois)::DATE AS debut_mois, sum(energie) AS energie
FROM (SELECT DISTINCT * FROM $raw_history)
WHERE depart IS NOT NULL AND date_mois IS NOT NULL
GROUP BY ALL
