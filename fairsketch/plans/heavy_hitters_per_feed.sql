-- heavy_hitters_per_feed
WITH items AS (
    SELECT msg_id, batch_id, sent_at, feed, line,
           TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
    FROM item_feed
    WHERE regexp_full_match(line, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
),
h AS (SELECT feed, item, count(*) AS freq FROM items GROUP BY feed, item)
SELECT feed, item, CAST(freq AS BIGINT) AS freq FROM h
QUALIFY rank() OVER (PARTITION BY feed ORDER BY freq DESC) <= 5
