-- A word goes if one of the 20-word windows over it is not the first with those words.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(max(text), ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id
), windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS phrase, count(*) OVER onward = 20 AS is_whole
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats FROM windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT * FROM judged QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
