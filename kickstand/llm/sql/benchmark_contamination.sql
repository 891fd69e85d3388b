WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, words[start:start + 9] AS phrase
    FROM split, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(start)
    WHERE side = 'item' AND len(words) > 0
), phrases AS (
    SELECT id AS doc_id, start, words[start:start + size - 1] AS phrase
    FROM (
        SELECT id, words, size, unnest(range(1, len(words) - size + 2)) AS start
        FROM split, (SELECT DISTINCT len(phrase) AS size FROM windows)
        WHERE side = 'document'
    )
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS position
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE side = 'document'
