-- uses: zoned_events
SELECT m.zone_id AS from_zone, r.zone_id AS to_zone, count(*) AS messages, count(DISTINCT m.user_id) AS senders,
       avg(great_circle_km(m.lat, m.lon, r.lat, r.lon)) AS mean_km
FROM zoned_events m
ASOF JOIN (
    SELECT * FROM zoned_events QUALIFY row_number() OVER (PARTITION BY user_id, event_ts ORDER BY event_id DESC) = 1
) r ON r.user_id = m.message_to AND m.event_ts >= r.event_ts
WHERE m.event_type = 'message' AND m.message_to <> m.user_id GROUP BY 1, 2
