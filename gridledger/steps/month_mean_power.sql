SELECT *, energie / 744 / 1000 AS pmoyj, energie / 672 / 1000 AS pmoyh,
       energie / nullif(nombre_heures, 0) / 1000 AS pmoym
FROM $month_hours
