-- count_sketch_build
WITH items AS (
    SELECT msg_id, batch_id, sent_at, feed, line,
           TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
    FROM item_feed
    WHERE regexp_full_match(line, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
),
s AS (SELECT width AS w, prime AS p FROM sketch_specs WHERE spec_id = 4),
hb AS (SELECT row_id, a, b FROM sketch_hashes WHERE spec_id = 4 AND role = 'cs_bucket'),
hs AS (SELECT row_id, a, b FROM sketch_hashes WHERE spec_id = 4 AND role = 'cs_sign'),
cells AS (
    SELECT hb.row_id,
           CAST((((hb.a * (((i.item % s.p) + s.p) % s.p) + hb.b) % s.p) % s.w) AS INTEGER) AS bucket,
           sum(CASE WHEN (((hs.a * (((i.item % s.p) + s.p) % s.p) + hs.b) % s.p) % s.w) % 2 = 0 THEN 1 ELSE -1 END) AS counter
    FROM items i, s, hb JOIN hs ON hs.row_id = hb.row_id
    GROUP BY 1, 2
)
SELECT row_id, bucket, CAST(counter AS BIGINT) AS counter FROM cells WHERE counter <> 0
