SELECT * EXCLUDE (series, depart) FROM $power_series WHERE series = 'replay'
