WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc, doc_id, len(words) AS n_words, unnest(range(len(words))) AS place,
           unnest(words) AS word
    FROM split
), shingles AS (
    SELECT DISTINCT doc, doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 0 OR place + 3 <= n_words
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 90 * greatest(a.size, b.size)
    GROUP BY a.doc, a.doc_id, a.size, b.doc, b.doc_id, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM split
    UNION
    SELECT reached.doc_id, links.other_id
    FROM reached JOIN links ON reached.other_id IS NOT DISTINCT FROM links.doc_id
), classes AS (
    SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id
)
SELECT split.doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM split
LEFT JOIN (SELECT DISTINCT doc, size FROM members) USING (doc)
JOIN classes ON split.doc_id IS NOT DISTINCT FROM classes.doc_id
