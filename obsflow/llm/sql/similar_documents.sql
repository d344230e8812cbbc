WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n_words, 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM common JOIN sizes of_a ON of_a.doc_id = a JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * shared >= 85 * (of_a.n_shingles + of_b.n_shingles - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
), copies AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS copy_of FROM documents
)
SELECT doc_id, n_shingles, min(other) AS component_id, copy_of
FROM sizes JOIN reach USING (doc_id) JOIN copies USING (doc_id)
GROUP BY ALL
