-- The twenty best documents for each item of the benchmark, from the scores of all of them.
WITH uses AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
asked AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM uses),
postings AS (SELECT doc_id, term, count(*) AS repeats FROM uses GROUP BY ALL),
norms AS (
    SELECT doc_id, 75 + (25 * count(*) * n_docs) // n_terms AS norm
    FROM uses, corpus GROUP BY doc_id, n_docs, n_terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n_docs),
scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * repeats) // (1000 * repeats + 12 * norm)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
