-- uses: last_location
SELECT a.user_id, b.user_id AS neighbour_id, great_circle_km(a.lat, a.lon, b.lat, b.lon) AS distance_km,
       coalesce(a.zone_id = b.zone_id, false) AS same_zone
FROM last_location a JOIN last_location b ON a.user_id <> b.user_id
