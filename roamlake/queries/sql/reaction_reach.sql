-- uses: social_events, nearest_city
WITH placed AS (SELECT e.*, zone_id FROM social_events e JOIN nearest_city USING (event_id)),
originals AS (
    SELECT * FROM placed WHERE event_type = 'message'
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY event_ts, event_id) = 1
)
SELECT message_id, o.user_id AS author_id, o.zone_id, count(*) AS reactions, count(DISTINCT r.user_id) AS reactors,
       count(DISTINCT r.zone_id) AS zones_reached, max(great_circle_km(o.lat, o.lon, r.lat, r.lon)) AS farthest_km
FROM originals o JOIN placed r USING (message_id) WHERE r.event_type = 'reaction' GROUP BY 1, 2, 3
