"""DuckDB reference queries that reproduce the results of the corpus jobs, where expressible in SQL."""

_WORDS = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE tokenised AS ({_WORDS}),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM tokenised, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS places(place)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS both_have
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * both_have >= 80 * (a.n_shingles + b.n_shingles - both_have)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

UNIGRAM_SCORES = f"""
WITH tokenised AS ({_WORDS}),
tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out, unnest(list_append(words, ' ')) AS token FROM tokenised
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
