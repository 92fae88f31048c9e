SELECT *, (date_mois - INTERVAL 1 MONTH)::DATE AS previous_month,
       (date_mois + INTERVAL 1 MONTH)::DATE AS next_month
FROM $live_readings
