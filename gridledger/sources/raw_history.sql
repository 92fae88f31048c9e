-- The energy history, with NaN read as missing and -0.0 as 0.0.
SELECT * REPLACE (
    IF(isnan(energie), NULL, energie + 0.0) AS energie)
FROM energy_history
