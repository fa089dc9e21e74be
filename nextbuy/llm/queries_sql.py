"""DuckDB reference implementations of the ``queries`` expressible in SQL, used by tests."""

EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CAST(CAST(unhex(sha1(coalesce(html, ''))) AS BIT) AS VARCHAR) AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || substr(bits, place, 5) AS INTEGER) + 1]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to
FROM payloads
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM keyed
    WHERE length(line_key) >= 40
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, line, place, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""
