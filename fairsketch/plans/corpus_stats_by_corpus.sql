-- corpus_stats_by_corpus
WITH docs AS (
    SELECT doc_id, any_value(corpus) AS corpus, any_value(body) AS text
    FROM text_docs WHERE body IS NOT NULL GROUP BY doc_id
),
words AS (
    SELECT doc_id, corpus, unnest(string_split(text, ' ')) AS word FROM docs
),
v AS (SELECT DISTINCT corpus, word FROM words),
vs AS (SELECT corpus, count(*) AS n_words, avg(length(word)) AS avg_word_len FROM v GROUP BY corpus),
nd AS (SELECT corpus, count(*) AS n_docs FROM docs GROUP BY corpus)
SELECT nd.corpus, CAST(nd.n_docs AS BIGINT) AS n_docs, CAST(vs.n_words AS BIGINT) AS n_words, vs.avg_word_len
FROM nd LEFT JOIN vs USING (corpus)
