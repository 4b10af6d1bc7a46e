-- uses: social_events
SELECT DISTINCT user_id, channel_id FROM social_events WHERE event_type = 'subscription' AND channel_id IS NOT NULL
