-- uses: social_events, flat_log
SELECT event_id, e.event_type, e.user_id, CASE e.event_type WHEN 'message' THEN message_ts ELSE datetime END AS act_ts,
       e.message_to, e.channel_id, e.lat, e.lon
FROM social_events e JOIN flat_log USING (event_id)
WHERE e.event_type = 'subscription' OR e.event_type = 'message' AND e.message_to IS NOT NULL
