SELECT * EXCLUDE (series, run_date, carried_forward) FROM $power_series WHERE series = 'feeder'
