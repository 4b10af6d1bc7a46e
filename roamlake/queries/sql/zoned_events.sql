-- uses: social_events, city_dim
-- The located events with their nearest city.
SELECT e.*, event_ts::DATE AS event_day, city_id AS zone_id, city_name AS zone_name, timezone,
       great_circle_km(lat, lon, city_lat, city_lon) AS distance_km
FROM social_events e JOIN city_dim ON lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY distance_km, city_id) = 1
