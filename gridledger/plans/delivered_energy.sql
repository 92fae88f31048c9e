SELECT * FROM $history_rows
UNION ALL
SELECT * FROM $live_readings
