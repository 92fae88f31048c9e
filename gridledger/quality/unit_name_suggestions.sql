-- DuckDB's edit distance counts bytes, so each pair is first respelt in one-byte letters.
WITH listed AS (
    SELECT DISTINCT imputation AS suggestion FROM $structure_dimension WHERE imputation <> ''
), unlisted AS (
    SELECT imputation, count(*) AS event_rows
    FROM (SELECT trim(imputation, $whitespace) AS imputation FROM $raw_events)
    WHERE imputation <> '' AND imputation NOT IN (FROM listed)
    GROUP BY ALL
), pairs AS (
    SELECT imputation, suggestion,
           array_to_string(list_distinct(string_split(lower(imputation || suggestion), '')), '')
               AS letters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS plain
    FROM unlisted, listed
), nearest AS (
    SELECT imputation, suggestion,
           levenshtein(translate(lower(imputation), letters, plain),
                       translate(lower(suggestion), letters, plain))::INT AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY imputation ORDER BY distance, suggestion) = 1
)
SELECT * FROM unlisted LEFT JOIN nearest USING (imputation)
