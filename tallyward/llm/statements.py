"""DuckDB reference queries for testing the results in ``queries`` that SQL can express."""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

JACCARD_LINKS_SQL = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
    FROM texts),
members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""

JACCARD_COMPONENTS_SQL = f"SELECT * EXCLUDE n_links FROM ({JACCARD_LINKS_SQL})"

# DuckDB has no CRC-32, so the held-out ids are passed in as the $held_out parameter.
UNIGRAM_SCORES_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
tokens AS MATERIALIZED (
    SELECT doc_id, list_contains($held_out, doc_id) AS held_out, unnest(words || ['']) AS token
    FROM texts),
counts AS MATERIALIZED (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out"""

EXACT_NEIGHBORS_SQL = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL)
SELECT q.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY q.vec_id ORDER BY list_dot_product(q.v, c.v) DESC, c.vec_id) AS rank,
    c.vec_id, list_dot_product(q.v, c.v) AS score
FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20"""
