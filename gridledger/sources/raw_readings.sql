-- The meter readings, with NaN read as missing and -0.0 as 0.0.
SELECT * REPLACE (
    IF(isnan(energie_livree), NULL, energie_livree + 0.0) AS energie_livree)
FROM meter_readings
