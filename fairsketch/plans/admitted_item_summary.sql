-- admitted_item_summary
WITH items AS (
    SELECT msg_id, batch_id, sent_at, feed, line,
           TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
    FROM item_feed
    WHERE regexp_full_match(line, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
),
sizes AS (SELECT batch_id, count(*) AS n FROM items GROUP BY batch_id),
cum AS (SELECT batch_id, sum(n) OVER (ORDER BY batch_id) AS c FROM sizes),
last AS (SELECT min(batch_id) AS b FROM cum WHERE c >= 1000000),
adm AS (SELECT item FROM items, last WHERE last.b IS NULL OR batch_id <= last.b)
SELECT CAST(count(*) AS BIGINT) AS n_items, CAST(count(DISTINCT item) AS BIGINT) AS n_distinct, max(item) AS max_item
FROM adm
