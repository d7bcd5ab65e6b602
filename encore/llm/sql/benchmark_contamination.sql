-- Per document, the words inside 13-word windows of benchmark items, and those items.
WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE item_id IS NOT NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, size, unnest(starts) AS start,
        unnest(list_transform(starts, lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM texts, sizes)
    WHERE item_id IS NULL OR size = least(len(words), 13)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT found.doc_id, quoted.item_id::VARCHAR AS item,
            unnest(range(found.start, found.start + found.size)) AS place
        FROM windows found JOIN windows quoted USING (phrase)
        WHERE found.item_id IS NULL AND quoted.item_id IS NOT NULL
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
