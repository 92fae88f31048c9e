SELECT DISTINCT trim(imputation, $whitespace) AS imputation,
                trim(groupement, $whitespace) AS groupement,
                trim(segment, $whitespace) AS segment
FROM unit_structures
