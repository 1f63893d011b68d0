-- count_min_build
WITH items AS (
    SELECT msg_id, batch_id, sent_at, feed, line,
           TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
    FROM item_feed
    WHERE regexp_full_match(line, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
), spec AS (SELECT width AS w, prime AS p FROM sketch_specs WHERE spec_id = 11),
h AS (SELECT row_id, a, b FROM sketch_hashes WHERE spec_id = 11 AND role = 'cm')
SELECT h.row_id, CAST((((h.a * (((i.item % s.p) + s.p) % s.p) + h.b) % s.p) % s.w) AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS counter
FROM items i, spec s, h GROUP BY 1, 2
