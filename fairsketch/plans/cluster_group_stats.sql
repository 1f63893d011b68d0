-- cluster_group_stats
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
m AS (SELECT cluster, grp, count(*) AS n, avg(lat) AS m0, avg(lon) AS m1 FROM a GROUP BY cluster, grp)
SELECT m.cluster, m.grp, CAST(m.n AS BIGINT) AS n, [m.m0, m.m1] AS mean,
       sum((a.lat - m.m0) * (a.lat - m.m0) + (a.lon - m.m1) * (a.lon - m.m1)) AS sse
FROM m JOIN a ON a.cluster = m.cluster AND a.grp IS NOT DISTINCT FROM m.grp
GROUP BY m.cluster, m.grp, m.n, m.m0, m.m1
