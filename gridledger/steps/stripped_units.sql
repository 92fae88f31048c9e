SELECT imputation, trim(imputation, $whitespace) AS stripped FROM $raw_events
