-- top_words
WITH docs AS (
    SELECT doc_id, any_value(corpus) AS corpus, any_value(body) AS text
    FROM text_docs WHERE body IS NOT NULL GROUP BY doc_id
),
words AS (
    SELECT doc_id, corpus, unnest(string_split(text, ' ')) AS word FROM docs
),
wc AS (SELECT word, count(*) AS freq FROM words GROUP BY word),
kth AS (SELECT min(freq) AS f FROM (SELECT freq FROM wc ORDER BY freq DESC LIMIT 25))
SELECT word, CAST(freq AS BIGINT) AS freq FROM wc, kth WHERE freq >= kth.f
