SELECT m.*, groupement, segment
FROM $outage_metrics m
JOIN $structure_dimension s ON s.imputation = m.imputation
WHERE segment IS NOT NULL
