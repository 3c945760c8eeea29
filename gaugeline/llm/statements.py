"""DuckDB SQL reference queries that tests use to verify the output of selected jobs."""

_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW same AS (PARTITION BY normalised)
"""

LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), runs AS (
    SELECT doc_id, place,
           [word, lead(word) OVER doc, lead(word, 2) OVER doc, lead(word, 3) OVER doc] AS run
    FROM numbered
    WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place, CASE WHEN run = ['under', 'the', 'mit', 'license'] THEN 'mit'
                               WHEN run = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                               WHEN run[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM runs
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""

UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out) AS held_out,
           unnest(list_append(regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
