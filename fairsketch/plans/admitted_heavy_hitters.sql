-- admitted_heavy_hitters
WITH items AS (
    SELECT msg_id, batch_id, sent_at, feed, line,
           TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
    FROM item_feed
    WHERE regexp_full_match(line, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND TRY_CAST(trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
), hist AS (SELECT item, count(*) AS freq FROM items GROUP BY item), kth AS (SELECT min(freq) AS f FROM (SELECT freq FROM hist ORDER BY freq DESC LIMIT 10)),
q AS (SELECT item, freq FROM hist, kth WHERE freq >= kth.f), s AS (SELECT width AS w, prime AS p FROM sketch_specs WHERE spec_id = 12),
hcm AS (SELECT row_id, a, b FROM sketch_hashes WHERE spec_id = 12 AND role = 'cm'),
hcb AS (SELECT row_id, a, b FROM sketch_hashes WHERE spec_id = 12 AND role = 'cs_bucket'),
hcs AS (SELECT row_id, a, b FROM sketch_hashes WHERE spec_id = 12 AND role = 'cs_sign'),
res AS (SELECT ((item % s.p) + s.p) % s.p AS r, count(*) AS n FROM items, s GROUP BY 1),
hx AS (
    SELECT x.r, hcm.row_id,
           CAST(((hcm.a * x.r + hcm.b) % s.p) % s.w AS INTEGER) AS cm_bucket,
           CAST(((hcb.a * x.r + hcb.b) % s.p) % s.w AS INTEGER) AS cs_bucket,
           CASE WHEN (((hcs.a * x.r + hcs.b) % s.p) % s.w) % 2 = 0 THEN 1 ELSE -1 END AS sign
    FROM (SELECT r FROM res) x, s, hcm
    JOIN hcb ON hcb.row_id = hcm.row_id JOIN hcs ON hcs.row_id = hcm.row_id
),
cm AS (SELECT hx.row_id, hx.cm_bucket AS bucket, sum(res.n) AS counter FROM hx JOIN res USING (r) GROUP BY 1, 2),
cs AS (SELECT hx.row_id, hx.cs_bucket AS bucket, sum(hx.sign * res.n) AS counter FROM hx JOIN res USING (r) GROUP BY 1, 2),
est AS (
    SELECT q.item, q.freq,
           CAST(min(cm.counter) AS BIGINT) AS est_cm,
           CAST(median(hx.sign * coalesce(cs.counter, 0)) AS DOUBLE) AS est_cs
    FROM q, s
    JOIN hx ON hx.r = ((q.item % s.p) + s.p) % s.p
    JOIN cm ON cm.row_id = hx.row_id AND cm.bucket = hx.cm_bucket
    LEFT JOIN cs ON cs.row_id = hx.row_id AND cs.bucket = hx.cs_bucket
    GROUP BY q.item, q.freq
),
summ AS (SELECT sum(freq) AS n_items, count(*) AS n_distinct FROM hist),
errs AS (SELECT count(*) AS n_heavy, avg(abs(freq - est_cm) / freq) AS e_cm, avg(abs(freq - est_cs) / freq) AS e_cs FROM est)
SELECT item, CAST(freq AS BIGINT) AS freq, est_cm, est_cs,
       CAST(summ.n_items AS BIGINT) AS n_items, CAST(summ.n_distinct AS BIGINT) AS n_distinct,
       CAST(errs.n_heavy AS BIGINT) AS n_heavy, errs.e_cm AS avg_rel_err_cm, errs.e_cs AS avg_rel_err_cs
FROM est, summ, errs
