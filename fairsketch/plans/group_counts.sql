-- group_counts
WITH pts AS (
    SELECT pickup_id, any_value(lat) AS lat, any_value(lon) AS lon,
           any_value(trim(grp, ' ' || chr(9) || chr(13) || chr(10))) AS grp,
           any_value(picked_at) AS picked_at, any_value(zone) AS zone
    FROM pickups
    WHERE isfinite(lat) AND isfinite(lon)
    GROUP BY pickup_id
)
SELECT CAST(count(*) FILTER (WHERE grp IN ('A', 'B')) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE grp = 'A') AS BIGINT) AS n_a,
       CAST(count(*) FILTER (WHERE grp = 'B') AS BIGINT) AS n_b
FROM pts
