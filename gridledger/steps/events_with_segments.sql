SELECT e.*, groupement, segment
FROM $all_events e LEFT JOIN $structure_dimension USING (imputation)
WHERE segment IS NOT NULL
