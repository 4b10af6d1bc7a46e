-- uses: social_events, nearest_city
WITH placed AS (SELECT e.*, zone_id FROM social_events e JOIN nearest_city USING (event_id))
SELECT r.event_id AS reaction_event_id, m.event_id AS message_event_id, message_id, r.zone_id AS reaction_zone_id,
       m.zone_id AS message_zone_id, (epoch_us(r.event_ts) - epoch_us(m.event_ts)) // 1000000 AS delay_seconds
FROM placed r JOIN placed m USING (message_id)
WHERE r.event_type = 'reaction' AND m.event_type = 'message'
  AND r.event_ts BETWEEN m.event_ts AND m.event_ts + INTERVAL 24 HOUR
