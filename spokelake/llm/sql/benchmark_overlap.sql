WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), places AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts
), item_windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           array_to_string(words[place:place + 9], ' ') AS phrase
    FROM places
    WHERE doc_id IS NULL AND place + size - 1 <= len(words)
), document_windows AS (
    SELECT doc_id, place, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM places JOIN (SELECT DISTINCT size FROM item_windows) ON place + size - 1 <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + size)) AS hit
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
