-- item_counts_upsert
WITH items AS (
    SELECT msg_id, batch_id, sent_at, feed, line,
           TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
    FROM item_feed
    WHERE regexp_full_match(line, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
)
SELECT item, CAST(count(*) AS BIGINT) AS freq, max(batch_id) AS last_batch FROM items GROUP BY item
