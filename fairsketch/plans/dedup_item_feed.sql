-- dedup_item_feed
SELECT msg_id, arg_min(batch_id, batch_id) AS batch_id, arg_min(sent_at, batch_id) AS sent_at,
       arg_min(feed, batch_id) AS feed, arg_min(line, batch_id) AS line, CAST(count(*) AS BIGINT) AS deliveries
FROM item_feed GROUP BY msg_id
