-- pickup_points_upsert
SELECT pickup_id, arg_max(picked_at, loaded_at) AS picked_at, max(loaded_at) AS loaded_at,
       arg_max(lat, loaded_at) AS lat, arg_max(lon, loaded_at) AS lon,
       arg_max(grp, loaded_at) AS grp, arg_max(zone, loaded_at) AS zone
FROM pickups GROUP BY pickup_id
