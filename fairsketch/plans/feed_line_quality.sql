-- feed_line_quality
WITH items AS (
    SELECT msg_id, batch_id, sent_at, feed, line,
           TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
    FROM item_feed
    WHERE regexp_full_match(line, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
),
v AS (SELECT feed, count(*) AS n FROM items GROUP BY feed)
SELECT f.feed, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(coalesce(any_value(v.n), 0) AS BIGINT) AS n_valid,
       CAST(count(*) - coalesce(any_value(v.n), 0) AS BIGINT) AS n_invalid,
       CAST(count(*) - count(DISTINCT f.msg_id) AS BIGINT) AS n_repeated
FROM item_feed f LEFT JOIN v ON v.feed = f.feed GROUP BY f.feed
