"""Brute-force reference implementations of ``queries`` in DuckDB SQL. Input tables must have unique ids."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))]) AS s
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reached AS (
    SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
), components AS (
    SELECT a AS doc_id, min(b) AS lowest FROM reached GROUP BY a
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components USING (doc_id)
"""

_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^{_SEPARATOR_CHARS}]+') AS words FROM benchmark
), windows AS (
    SELECT item, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS wanted
    FROM items
    WHERE len(words) > 0
), split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[{_SEPARATOR_CHARS}]*[^{_SEPARATOR_CHARS}]+') AS pieces FROM documents
), pieces AS (
    SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split
), words AS (
    SELECT doc_id, place, regexp_extract(piece, '[^{_SEPARATOR_CHARS}]+') AS word, sum(length(piece)) OVER in_order AS stop,
        list(regexp_extract(piece, '[^{_SEPARATOR_CHARS}]+'))
            OVER (in_order ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM pieces
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(wanted))) AS place
    FROM words JOIN windows ON word = wanted[1] AND ahead[:len(wanted)] = wanted
), hit_words AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM words SEMI JOIN hits USING (doc_id, place)
), spans AS (
    SELECT doc_id, string_agg(start || '-' || stop, ',' ORDER BY start) AS ranges
    FROM (SELECT doc_id, min(stop - length(word)) AS start, max(stop) AS stop FROM hit_words GROUP BY doc_id, run)
    GROUP BY doc_id
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list_distinct(list(item))) AS ids FROM hits GROUP BY doc_id
)
SELECT doc_id, len(pieces) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
    coalesce(ranges, '') AS hit_characters
FROM split LEFT JOIN found USING (doc_id) LEFT JOIN spans USING (doc_id)
"""
