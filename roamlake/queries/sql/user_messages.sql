-- uses: zoned_events
SELECT event_id, user_id, event_ts, message_id, lat, lon, zone_id
FROM zoned_events WHERE event_type = 'message' AND message_id IS NOT NULL
