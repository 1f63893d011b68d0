-- word_document_frequency
WITH docs AS (
    SELECT doc_id, any_value(corpus) AS corpus, any_value(body) AS text
    FROM text_docs WHERE body IS NOT NULL GROUP BY doc_id
),
words AS (
    SELECT doc_id, corpus, unnest(string_split(text, ' ')) AS word FROM docs
),
pd AS (SELECT doc_id, word, count(*) AS c FROM words GROUP BY doc_id, word)
SELECT word, CAST(count(*) AS BIGINT) AS n_docs, CAST(sum(c) AS BIGINT) AS freq FROM pd GROUP BY word
