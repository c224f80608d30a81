"""DuckDB SQL reference implementations of the predefined corpus queries that SQL can express."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), ranked AS (
    SELECT doc_id, place, word,
        length = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
    FROM windows
), judged AS (
    SELECT doc_id, place, word,
        bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM ranked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

EXACT_DEDUP_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS letters
    FROM documents
), grouped AS (
    SELECT letters, first(doc_id ORDER BY n_points DESC, doc_id) AS keep_id, count(*) AS group_size
    FROM bare GROUP BY letters
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(letters) AS text_sha256
FROM bare JOIN grouped USING (letters)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN last_id END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""
