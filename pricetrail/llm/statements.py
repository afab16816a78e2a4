"""DuckDB reference queries for the corpus jobs' output, where SQL can express it.

They favour readability over performance and are only run by tests.
"""

_WORDS_SQL = r"""
SELECT doc_id, source, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

# Each iteration caps source targets at three times the source size and redistributes the excess.
SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len(words) AS size FROM ({_WORDS_SQL})),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels (step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1,
        sum(source_size * if(weight * level > 3 * source_size, -2, 1))
            / sum(if(weight * level > 3 * source_size, 0, weight))
    FROM levels, sources GROUP BY step HAVING step <= count(*)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

EXACT_NEIGHBOURS_SQL = """
SELECT q.vec_id AS query_id, v.vec_id
FROM embeddings q JOIN embeddings v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
QUALIFY row_number() OVER (
    PARTITION BY q.vec_id
    ORDER BY list_cosine_similarity(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) DESC, v.vec_id
) <= 5
"""

LISTED_URL_RULES_SQL = """
WITH parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
        ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda start: array_to_string(words[start : start + 4], ' ')
    )) AS shingle
    FROM ({_WORDS_SQL}) WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached (doc_id, reachable) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON reachable = one
)
SELECT doc_id, size AS n_shingles, min(reachable) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

# DuckDB has no CRC-32, so the fold hash is computed bit by bit. A space is the end-of-text token.
UNIGRAM_SCORES_SQL = f"""
WITH folds AS (
    SELECT doc_id, words, xor(4294967295, list_reduce(
        flatten([[(ord(digit) >> n & 1)::BIGINT FOR n IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384),
        4294967295::BIGINT
    )) % 7 = 2 AS held_out
    FROM ({_WORDS_SQL})
),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM folds),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS different FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + different + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
