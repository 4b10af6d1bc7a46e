-- uses: social_events, place_dim
SELECT event_id, user_id, best.place_id, best.distance_km
FROM (
    SELECT event_id, user_id,
           min({distance_km: great_circle_km(lat, lon, place_lat, place_lon), place_id: place_id}) AS best
    FROM social_events JOIN place_dim ON lat IS NOT NULL GROUP BY event_id, user_id
)
