-- heavy_hitters
WITH items AS (
    SELECT msg_id, batch_id, sent_at, feed, line,
           TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
    FROM item_feed
    WHERE regexp_full_match(line, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
), hist AS (SELECT item, count(*) AS freq FROM items GROUP BY item), kth AS (SELECT min(freq) AS f FROM (SELECT freq FROM hist ORDER BY freq DESC LIMIT 10))
SELECT item, CAST(freq AS BIGINT) AS freq FROM hist, kth WHERE freq >= kth.f
