"""DuckDB SQL reference implementations of three of the queries. Not designed to scale."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# Omits the query's last column, `n_near`, which counts the words in proximity matches.
BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
windows AS (
    SELECT DISTINCT item_id, words[place:place + 9] AS phrase, len(phrase) AS width
    FROM (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark),
         unnest(range(1, greatest(len(words) - 8, 2))) places(place)
    WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(places) AS place,
           unnest([words[p:p + width - 1] FOR p IN places]) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS places
          FROM texts, (SELECT DISTINCT width FROM windows))
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(list_count(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[p:p + 3], ' ') FOR p IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = component_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEATED_LINE_REMOVAL_SQL = rf"""
WITH lines AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM lines WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""
