-- document_word_counts
WITH docs AS (
    SELECT doc_id, any_value(corpus) AS corpus, any_value(body) AS text
    FROM text_docs WHERE body IS NOT NULL GROUP BY doc_id
),
words AS (
    SELECT doc_id, corpus, unnest(string_split(text, ' ')) AS word FROM docs
)
SELECT doc_id, word, CAST(count(*) AS BIGINT) AS freq FROM words GROUP BY doc_id, word
