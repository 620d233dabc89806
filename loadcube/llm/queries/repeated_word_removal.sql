WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           dense_rank() OVER (ORDER BY doc_id NULLS LAST) AS turn,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc, turn, len(words) AS n_words, unnest(range(len(words))) AS place,
           unnest(words) AS word
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content
    FROM places
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc, place, word,
           place + 13 <= n_words AND min(turn) OVER (PARTITION BY content) < turn AS is_repeat
    FROM windows
), kept AS (
    SELECT doc, place, word
    FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING)
), rejoined AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN rejoined USING (doc)
