-- uses: flat_log
SELECT event_id, event_type, user_id, event_ts, message_id, message_to, channel_id,
       CASE WHEN located THEN lat END AS lat, CASE WHEN located THEN lon END AS lon, date
FROM flat_log
WHERE event_type IN ('message', 'reaction', 'subscription') AND user_id IS NOT NULL AND event_ts IS NOT NULL
