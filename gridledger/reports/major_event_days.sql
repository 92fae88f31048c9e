WITH days AS (
    SELECT date, count(*) AS incident_count, sum(end_kwh_2 / 1000) AS counted_mwh
    FROM $clean_incidents GROUP BY ALL HAVING counted_mwh > 0
)
SELECT *, coalesce(counted_mwh > threshold_mwh, false) AS major
FROM (SELECT *, (SELECT exp(avg(ln(b.counted_mwh)) + 2.5 * stddev_samp(ln(b.counted_mwh)))
                 FROM days b WHERE year(d.date) - year(b.date) BETWEEN 1 AND 5) AS threshold_mwh
      FROM days d)
