WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT row_key, is_item, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS position
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_key ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS coming
    FROM placed
), windows AS MATERIALIZED (
    SELECT row_key, is_item, id, position, size, array_to_string(coming[:size], ' ') AS spelling
    FROM ahead JOIN sizes ON size <= len(coming)
    WHERE NOT is_item OR size = least(n_words, 13)
), hits AS (
    SELECT own.row_key, item.id::VARCHAR AS item_id,
        unnest(range(own.position, own.position + own.size)) AS position
    FROM windows AS own JOIN windows AS item USING (spelling)
    WHERE item.is_item AND NOT own.is_item
), found AS (
    SELECT row_key, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_key
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found USING (row_key)
WHERE NOT is_item
