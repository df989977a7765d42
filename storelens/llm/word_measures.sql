-- The measures of each document's words and lines, and whether they alone reject it.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - 1), lambda i: {'place': i, 'three': words[i:i + 2]}), max_depth := 2)
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM measured
