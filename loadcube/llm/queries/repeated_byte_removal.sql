-- A byte is two hexadecimal digits, so a window of 200 bytes is 400 characters.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, hex(encode(coalesce(text, ''))) AS digits
    FROM documents
), pieces AS MATERIALIZED (
    -- A slice costs by the length of its string, so windows are cut from overlapping pieces.
    SELECT doc, origin, digits[2 * origin + 1:2 * (origin + 399)] AS piece
    FROM (SELECT *, unnest(range(0, strlen(digits) // 2, 200)) AS origin FROM texts)
), windows AS (
    SELECT doc, origin + i AS start, md5_number(piece[2 * i + 1:2 * i + 400]) AS content
    FROM (SELECT *, unnest(range(strlen(piece) // 2 - 199)) AS i FROM pieces)
), repeats AS (
    SELECT doc, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), gaps AS (
    SELECT doc, start, lag(start + 200) OVER (PARTITION BY doc ORDER BY start) AS previous_end
    FROM repeats
    QUALIFY previous_end IS NULL OR previous_end < start
), before_spans AS (
    SELECT doc, count(*) AS n_spans,
           string_agg(digits[2 * coalesce(previous_end, 0) + 1:2 * start], '' ORDER BY start)
               AS head
    FROM gaps JOIN texts USING (doc)
    GROUP BY doc
), trimmed AS (
    SELECT doc_id, digits, n_spans, concat(head, digits[2 * coalesce(last_end, 0) + 1:]) AS kept
    FROM texts
    LEFT JOIN before_spans USING (doc)
    LEFT JOIN (SELECT doc, max(start) + 200 AS last_end FROM repeats GROUP BY doc) USING (doc)
)
SELECT doc_id, strlen(digits) // 2 AS n_bytes, (strlen(digits) - strlen(kept)) // 2 AS n_removed,
       coalesce(n_spans, 0) AS n_spans, sha256(unhex(kept)) AS kept_sha256
FROM trimmed
