-- load_documents
SELECT doc_id, any_value(corpus) AS corpus, any_value(body) AS text
FROM text_docs WHERE body IS NOT NULL GROUP BY doc_id
