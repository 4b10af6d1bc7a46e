-- uses: social_events, zoned_events, city_editions
WITH revised AS (
    SELECT event_id, city_id AS new_zone_id, city_name AS new_zone_name,
           great_circle_km(lat, lon, city_lat, city_lon) AS new_distance_km
    FROM social_events LEFT JOIN city_editions ON edition = 'revised' WHERE lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY new_distance_km, city_id) = 1
)
SELECT event_id, zone_id AS old_zone_id, new_zone_id, new_zone_name, new_distance_km
FROM revised LEFT JOIN zoned_events USING (event_id) WHERE zone_id IS DISTINCT FROM new_zone_id
