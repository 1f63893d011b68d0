-- cluster_composition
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
)
SELECT c.cluster, c.center,
       CAST(count(a.pickup_id) FILTER (WHERE a.grp = 'A') AS BIGINT) AS n_a,
       CAST(count(a.pickup_id) FILTER (WHERE a.grp = 'B') AS BIGINT) AS n_b
FROM c LEFT JOIN a ON a.cluster = c.cluster
GROUP BY c.cluster, c.center
