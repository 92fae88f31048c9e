SELECT * FROM $manoeuvre_extract WHERE imputation IS NOT NULL AND resp_end IS NOT NULL
