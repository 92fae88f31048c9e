SELECT *, puissance_coupee * seconds / 3600 AS end_kwh FROM $booked_durations
