SELECT date_trunc('month', date)::DATE AS date_mois, energie_livree AS energie,
       depart_el AS depart, poste_source, year(date)::INT AS annee
FROM $reading_extract
