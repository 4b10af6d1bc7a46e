-- uses: event_updates_merge, city_dim
SELECT e.*, city_id AS zone_id, city_name AS zone_name
FROM event_updates_merge e JOIN city_dim ON lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY great_circle_km(lat, lon, city_lat, city_lon), city_id) = 1
