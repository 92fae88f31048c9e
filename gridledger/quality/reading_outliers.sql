WITH centred AS (
    SELECT *, median(energie_livree) OVER (PARTITION BY depart, date_trunc('month', date_releve))
              AS median_kwh
    FROM (SELECT DISTINCT depart, date_releve, energie_livree FROM $usable_readings)
)
SELECT *, median(abs(energie_livree - median_kwh))
          OVER (PARTITION BY depart, date_trunc('month', date_releve)) AS mad_kwh
FROM centred
QUALIFY mad_kwh > 0 AND abs(energie_livree - median_kwh) > 10 * mad_kwh
