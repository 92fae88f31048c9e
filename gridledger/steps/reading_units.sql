SELECT *, energie / 1e3 AS mwh, energie / 1e6 AS gwh FROM $live_readings
