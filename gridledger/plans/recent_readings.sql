SELECT * FROM $raw_readings WHERE year(date_releve) >= 2025
