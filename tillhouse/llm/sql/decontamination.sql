WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
),
worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE NOT is_document AND len(words) > 0),
placed AS (
    SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS text_number FROM worded)
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY text_number ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS next
    FROM placed
),
windows AS (
    SELECT doc_id, item_id, is_document, width, place, next[:width] AS phrase
    FROM ahead JOIN widths ON width <= len(next) AND (is_document OR width = least(size, 13))
),
hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.place, found.place + found.width)) AS word
    FROM windows found JOIN windows item USING (phrase)
    WHERE found.is_document AND NOT item.is_document
),
per_document AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN per_document USING (doc_id)
WHERE is_document
