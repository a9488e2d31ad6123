WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (row_no) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (SELECT x.row_no AS a, y.row_no AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sized x ON x.row_no = a JOIN sized y ON y.row_no = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached (row_no, other) AS (
    SELECT row_no, row_no FROM sized
    UNION
    SELECT row_no, b FROM reached JOIN links ON a = other
)
SELECT own.doc_id, own.n_shingles, min(member.doc_id) AS component_id, count(*) AS component_size
FROM sized own JOIN reached USING (row_no) JOIN sized member ON member.row_no = other
GROUP BY own.row_no, own.doc_id, own.n_shingles
