SELECT * EXCLUDE (series, depart, run_date, carried_forward)
FROM $power_series
WHERE series = 'grid'
