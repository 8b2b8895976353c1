"""DuckDB reference queries for jobs that need no trained model. Tests compare each job's output with its query."""

_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_CASE_TEXT} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id,
           if(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
           AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT neighbour, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

PAGE_CAPTURES = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               (('0x' || substr(sha1(payload), i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5) & 31) + 1]
           FOR i IN range(32)], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to,
       coalesce(nullif(replace(url, ' ', '%20'), ''), 'about:blank') AS url
FROM (SELECT *, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id FROM pages)
"""
