"""Brute-force DuckDB SQL reference implementations of some of the corpus queries."""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle)
    WHERE one.doc_id != other.doc_id GROUP BY ALL
), links AS (
    SELECT a, b
    FROM overlapping JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 90 * (one.size + other.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place:place + 4])::INT + 1]
        FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce('=' || source, '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
), split AS (
    SELECT doc_id, host, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
    FROM texts
), lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY host) AS host_size, regexp_extract_all(
        translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789', 'abcdefghijklmnopqrstuvwxyz000000000'
        ), '[^\x20\x09-\x0D]+') AS normalised
    FROM split
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY host, normalised) AS holders,
        holders > 10 AS frequent, frequent AND holders <= 0.001 * host_size AS rare
    FROM lines WHERE len(normalised) > 0
), judged AS (
    SELECT *, frequent
        AND (NOT rare OR sum(len(normalised)) FILTER (rare) OVER (PARTITION BY doc_id) > 3)
        AS removed
    FROM counted
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies, count(*) FILTER (removed) AS gone,
        sum(len(normalised)) FILTER (removed)::BIGINT AS words_gone,
        sum(len(normalised)) FILTER (frequent)::BIGINT AS words_shared
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(copies, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(words_shared, 0) >= greatest(20, 0.3 * n_words) AS kept,
    coalesce(words_gone, 0) AS n_removed_words,
    coalesce(gone, 0) AS n_removed_lines
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), windows AS (
    SELECT is_item, id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS words
    FROM placed, (SELECT DISTINCT least(n, 10) AS width FROM placed WHERE is_item)
    WHERE NOT is_item OR width = least(n, 10)
    QUALIFY place + width <= n + 1
), hits AS (
    SELECT doc.id, item.id AS item_id, doc.place, doc.width, doc.place - item.place AS shift,
        doc.place - row_number() OVER (
            PARTITION BY doc.id, item.id, doc.place - item.place ORDER BY doc.place) AS run
    FROM windows doc JOIN windows item USING (words)
    WHERE item.is_item AND NOT doc.is_item
), found AS (
    SELECT id, count(DISTINCT place + step) AS n, list_sort(list(DISTINCT item_id::TEXT)) AS items
    FROM hits, range(10) steps(step) WHERE step < width GROUP BY id
), matches AS (
    SELECT id, count(*) + width - 1 AS length FROM hits GROUP BY id, item_id, shift, run, width
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated,
    (SELECT coalesce(max(length), 0) FROM matches WHERE matches.id = worded.id) AS longest_match
FROM worded LEFT JOIN found USING (id)
WHERE NOT is_item
"""
