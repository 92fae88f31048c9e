-- The incidents, with NaN read as missing and -0.0 as 0.0.
SELECT * REPLACE (
    IF(isnan(puissance_coupee), NULL, puissance_coupee + 0.0) AS puissance_coupee,
    IF(isnan(energie_non_dist), NULL, energie_non_dist + 0.0) AS energie_non_dist)
FROM incidents
