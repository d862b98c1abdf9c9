"""Brute-force DuckDB SQL reference implementations of the corpus queries, for small tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_UPPER_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

# Use inside a WITH RECURSIVE clause whose ``links`` CTE lists each edge in both directions.
_COMPONENTS_CTE = """
reached AS (
    SELECT node, other FROM links
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
),
components AS (SELECT node, min(other) AS smallest FROM reached GROUP BY node)
"""

VECTOR_GROUPS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.9
),
{_COMPONENTS_CTE}
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON components.node = vec_id
"""

DOCUMENT_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_UPPER_TO_LOWER}), {_WORD_PATTERN}) AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN components ON node = doc_id
"""

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_cut
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS_SQL = f"""
WITH rules (verdict, domain, prefix) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
urls AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_UPPER_TO_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

# Convert the digest from hex to base32: every 10 hex digits map to 8 base32 digits.
ARCHIVED_PAYLOADS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
described AS (
    SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + (('0x' || substr(digest, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) % 32,
        1
    )), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM described
"""
