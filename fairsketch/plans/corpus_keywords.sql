-- corpus_keywords
WITH docs AS (SELECT DISTINCT doc_id, corpus, body FROM text_docs WHERE body IS NOT NULL),
words AS (SELECT corpus, unnest(string_split(body, ' ')) AS word FROM docs),
here AS (SELECT corpus, word, count(*)::DOUBLE AS a FROM words GROUP BY ALL),
sizes AS (SELECT corpus, sum(a) AS size_here, sum(sum(a)) OVER () AS size_all FROM here GROUP BY corpus),
both_sides AS (
    SELECT corpus, word, a, sum(a) OVER (PARTITION BY word) AS everywhere, size_here, size_all
    FROM here JOIN sizes USING (corpus)
),
expected AS (
    SELECT *, everywhere - a AS b, size_here * everywhere / size_all AS e,
           (size_all - size_here) * everywhere / size_all AS f
    FROM both_sides
),
scored AS (
    SELECT corpus, word, a, b, 2 * (a * ln(a / e) + CASE WHEN b > 0 THEN b * ln(b / f) ELSE 0 END) AS score
    FROM expected
    WHERE a * (size_all - size_here) > b * size_here
)
SELECT corpus, word, CAST(a AS BIGINT) AS freq, CAST(b AS BIGINT) AS freq_elsewhere, score
FROM scored
QUALIFY rank() OVER (PARTITION BY corpus ORDER BY round(score, 9) DESC) <= 20
