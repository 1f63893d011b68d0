-- cluster_fairness_profile
WITH pts AS (
    SELECT pickup_id, any_value(lat) AS lat, any_value(lon) AS lon,
           any_value(trim(grp, ' ' || chr(9) || chr(13) || chr(10))) AS grp,
           any_value(picked_at) AS picked_at, any_value(zone) AS zone
    FROM pickups
    WHERE isfinite(lat) AND isfinite(lon)
    GROUP BY pickup_id
), c AS (
    SELECT DISTINCT cluster, center FROM seed_centers WHERE set_id = 2
), a AS (
    SELECT p.*, c.cluster,
           (p.lat - c.center[1]) * (p.lat - c.center[1]) + (p.lon - c.center[2]) * (p.lon - c.center[2]) AS sq_dist
    FROM pts p, c
    QUALIFY row_number() OVER (PARTITION BY p.pickup_id ORDER BY sq_dist, c.cluster) = 1
),
ab AS (SELECT * FROM a WHERE grp IN ('A', 'B')),
m AS (SELECT cluster, grp, count(*) AS n, avg(lat) AS m0, avg(lon) AS m1 FROM ab GROUP BY cluster, grp),
sse AS (
    SELECT m.cluster, m.grp, m.n, m.m0, m.m1,
           sum((ab.lat - m.m0) * (ab.lat - m.m0) + (ab.lon - m.m1) * (ab.lon - m.m1)) AS sse
    FROM m JOIN ab ON ab.cluster = m.cluster AND ab.grp = m.grp
    GROUP BY m.cluster, m.grp, m.n, m.m0, m.m1
),
tot AS (SELECT count(*) FILTER (WHERE grp = 'A') AS na, count(*) FILTER (WHERE grp = 'B') AS nb FROM ab),
prof AS (
    SELECT c.cluster,
           coalesce(sa.n, 0) / tot.na AS alpha,
           coalesce(sb.n, 0) / tot.nb AS beta,
           CASE WHEN sa.n IS NULL THEN c.center ELSE [sa.m0, sa.m1] END AS mu_a,
           CASE WHEN sb.n IS NULL THEN c.center ELSE [sb.m0, sb.m1] END AS mu_b,
           coalesce(sa.sse, 0) AS sse_a, coalesce(sb.sse, 0) AS sse_b
    FROM c CROSS JOIN tot
    LEFT JOIN sse sa ON sa.cluster = c.cluster AND sa.grp = 'A'
    LEFT JOIN sse sb ON sb.cluster = c.cluster AND sb.grp = 'B'
)
SELECT cluster, alpha, beta, mu_a, mu_b,
       sqrt((mu_a[1] - mu_b[1]) * (mu_a[1] - mu_b[1]) + (mu_a[2] - mu_b[2]) * (mu_a[2] - mu_b[2])) AS ell,
       sse_a, sse_b
FROM prof
