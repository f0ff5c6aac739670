"""Brute-force DuckDB SQL reference implementations of the corpus queries, used for expected results in tests."""

TOP_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len(embedding) > 0 AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM placed
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 2, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
    ), reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, n_shingles
"""

# Applies the URL rules without resolving aliases, so verdicts are final only for pages that declare no aliases.
URL_RULE_VERDICTS_SQL = """
    WITH rules (verdict, domain, prefix) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
               ('block', 'net', '/es/'), ('block', 'net', '/fr/')
    ), parsed AS (
        SELECT page_id,
               translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
