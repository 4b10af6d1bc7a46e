-- uses: zoned_events
SELECT user_id, event_id, event_ts, zone_id, zone_name AS act_city
FROM zoned_events WHERE event_type = 'message' AND message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) = 1
