SELECT depart, debut_mois, energie AS history_kwh, live_kwh, live_days,
       live_kwh / nullif(energie, 0) AS ratio, year(debut_mois) >= 2025 AS counted_twice
FROM $feeder_month_totals
JOIN (SELECT depart, date_trunc('month', date)::DATE AS debut_mois,
             sum(energie_livree) AS live_kwh, count(DISTINCT date) AS live_days
      FROM $usable_readings GROUP BY ALL) USING (depart, debut_mois)
WHERE energie IS NOT NULL
