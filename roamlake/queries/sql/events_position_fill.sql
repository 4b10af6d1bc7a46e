-- uses: social_events, nearest_city
SELECT e.event_id, e.user_id, m.event_id AS source_event_id, m.lat, m.lon, z.zone_id,
       (epoch_us(e.event_ts) - epoch_us(m.event_ts)) // 1000000 AS age_seconds
FROM social_events e
ASOF LEFT JOIN (
    SELECT * FROM social_events WHERE event_type = 'message' AND lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_ts ORDER BY event_id DESC) = 1
) m ON e.user_id = m.user_id AND e.event_ts >= m.event_ts
LEFT JOIN nearest_city z ON z.event_id = m.event_id
WHERE e.event_type <> 'message' AND e.lat IS NULL
