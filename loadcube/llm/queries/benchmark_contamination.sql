WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)
), places AS (
    SELECT doc, is_item, item_id, len(words) AS n_words, unnest(range(len(words))) AS start,
           unnest(words) AS word
    FROM split
), runs AS (
    SELECT *, list(word) OVER ahead AS run
    FROM places
    WINDOW ahead AS (PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), widths AS (
    SELECT DISTINCT least(n_words, 13) AS width FROM places WHERE is_item
), windows AS MATERIALIZED (
    SELECT doc, is_item, item_id, width, start, array_to_string(run[1:width], ' ') AS content
    FROM runs JOIN widths ON width <= len(run) AND (NOT is_item OR width = least(n_words, 13))
), hits AS (
    SELECT found.doc, item.item_id, unnest(range(found.start, found.start + found.width)) AS place
    FROM windows found JOIN windows item USING (content)
    WHERE item.is_item AND NOT found.is_item
), totals AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (doc)
WHERE NOT is_item
