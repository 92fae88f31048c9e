SELECT DISTINCT * FROM $raw_history
