-- uses: social_events, zoned_events
SELECT event_id, e.event_type, e.user_id, e.event_ts, zone_id, zone_name, distance_km
FROM social_events e LEFT JOIN zoned_events USING (event_id)
