SELECT * FROM $recent_readings ORDER BY date_releve DESC
