"""Brute-force DuckDB SQL reference implementations of the corpus queries, for small tables."""

_LOWERED = "translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ')
                               FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
           unnest([array_to_string(w[i:i + n - 1], ' ')
                   FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
    FROM runs JOIN windows USING (n, phrase))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(ifnull(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM docs WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT q.vec_id AS query_id, c.vec_id,
       ifnull(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id)::INT AS rank
FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10"""
