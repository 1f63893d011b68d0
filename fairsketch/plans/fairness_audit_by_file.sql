-- fairness_audit_by_file
WITH raw AS (
    SELECT line_id, file_name, line_no, line,
           trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s
    FROM point_lines
),
f AS (
    SELECT *, list_transform(string_split(s, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS fields FROM raw WHERE s <> ''
),
p AS (
    SELECT *, len(fields) AS nf, fields[len(fields)] AS grp, fields[1:len(fields) - 1] AS raw_coords FROM f
),
q AS (
    SELECT *,
           nf >= 2
           AND list_bool_and(list_transform(raw_coords, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
           AND list_bool_and(list_transform(raw_coords, lambda x: isfinite(CAST(x AS DOUBLE))))
           AND grp <> '' AS parses
    FROM p
),
dims AS (
    SELECT file_name, nf - 1 AS dim, count(*) AS c FROM q WHERE parses GROUP BY 1, 2
),
mode AS (
    SELECT file_name, dim FROM dims QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY c DESC, dim DESC) = 1
),
valid AS (
    SELECT q.line_id, q.file_name, q.line_no,
           list_transform(q.raw_coords, lambda x: CAST(x AS DOUBLE)) AS point, q.grp
    FROM q JOIN mode ON mode.file_name = q.file_name AND mode.dim = q.nf - 1
    WHERE q.parses
),
fam AS (SELECT *, split_part(file_name, '_', 1) AS family FROM valid),
cs AS (
    SELECT DISTINCT CASE set_id WHEN 4 THEN 'gps' WHEN 5 THEN 'ring' WHEN 6 THEN 'feat' END AS family, cluster, center
    FROM seed_centers WHERE set_id IN (4, 5, 6)
),
d AS (
    SELECT fam.line_id, fam.file_name, fam.grp, cs.cluster,
           list_sum(list_transform(list_zip(fam.point, cs.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS sq_dist
    FROM fam JOIN cs ON cs.family = fam.family AND len(cs.center) = len(fam.point)
    QUALIFY row_number() OVER (PARTITION BY fam.line_id ORDER BY sq_dist, cs.cluster) = 1
),
g AS (
    SELECT file_name,
           CAST(count(*) FILTER (WHERE grp = 'A') AS BIGINT) AS n_a,
           CAST(count(*) FILTER (WHERE grp = 'B') AS BIGINT) AS n_b,
           avg(sq_dist) AS delta,
           coalesce(avg(sq_dist) FILTER (WHERE grp = 'A'), 0) AS cost_a,
           coalesce(avg(sq_dist) FILTER (WHERE grp = 'B'), 0) AS cost_b
    FROM d GROUP BY file_name
)
SELECT file_name, n_a, n_b, delta, greatest(cost_a, cost_b) AS phi FROM g
