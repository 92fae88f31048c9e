SELECT *, sum(tmc_day) OVER (by_day RANGE INTERVAL 29 DAY PRECEDING) AS tmc_30_days,
       sum(tmc_day) OVER (by_day RANGE INTERVAL 364 DAY PRECEDING) AS tmc_365_days
FROM (SELECT imputation, date, coalesce(sum(tmc_mm_pmoyj), 0) AS tmc_day
      FROM $outage_fact GROUP BY ALL)
WINDOW by_day AS (PARTITION BY imputation ORDER BY date)
