-- uses: nearest_city, flat_log
-- The subscriptions and direct messages that can give a user's last location.
SELECT f.user_id, event_id, CASE WHEN f.event_type = 'subscription' THEN datetime ELSE message_ts END AS act_ts,
       lat, lon, zone_id, date
FROM nearest_city JOIN flat_log f USING (event_id)
WHERE located AND act_ts IS NOT NULL
  AND (f.event_type = 'subscription' OR f.event_type = 'message' AND message_to IS NOT NULL)
