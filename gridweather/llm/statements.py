"""Independent brute-force reference implementations of three corpus queries in DuckDB SQL."""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(greatest(len(w) - 4, 1))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents)
    WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), chains AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT chains.doc_id, other FROM chains JOIN links ON links.doc_id = reached
)
SELECT doc_id, min(reached) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = chains.doc_id) AS n_links
FROM chains GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, payload, sha1(payload) AS hex, max(page_id) OVER (PARTITION BY payload) AS holder
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
), digits AS (
    -- Five hexadecimal digits make four in base 32.
    SELECT *, [(('0x' || substr(hex, 5 * (i // 4) + 1, 5))::INT >> (15 - 5 * (i % 4))) & 31
               FOR i IN range(32)] AS digits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', d + 1, 1) FOR d IN digits], '')
           AS payload_digest,
       if(page_id = holder, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to, true AS digest_ok
FROM digits
"""

DEDUPLICATE_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents)
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), repeats AS (
    SELECT *, place + 19 <= size AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
                  AS starts_repeat
    FROM passages
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
