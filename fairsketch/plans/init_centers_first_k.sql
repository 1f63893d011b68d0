-- init_centers_first_k
WITH pts AS (
    SELECT pickup_id, any_value(lat) AS lat, any_value(lon) AS lon,
           any_value(trim(grp, ' ' || chr(9) || chr(13) || chr(10))) AS grp,
           any_value(picked_at) AS picked_at, any_value(zone) AS zone
    FROM pickups
    WHERE isfinite(lat) AND isfinite(lon)
    GROUP BY pickup_id
)
SELECT CAST(row_number() OVER (ORDER BY pickup_id) - 1 AS INTEGER) AS cluster, pickup_id, [lat, lon] AS center
FROM pts WHERE grp IN ('A', 'B') ORDER BY pickup_id LIMIT 6
