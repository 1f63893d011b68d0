-- word_count_report
WITH docs AS (
    SELECT doc_id, any_value(corpus) AS corpus, any_value(body) AS text
    FROM text_docs WHERE body IS NOT NULL GROUP BY doc_id
),
words AS (
    SELECT doc_id, corpus, unnest(string_split(text, ' ')) AS word FROM docs
),
v AS (SELECT DISTINCT word FROM words)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM docs) AS n_docs, CAST(count(*) AS BIGINT) AS n_words,
       avg(length(word)) AS avg_word_len FROM v
