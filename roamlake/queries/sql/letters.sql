-- uses: social_events
SELECT least(user_id, message_to) AS user_left, greatest(user_id, message_to) AS user_right, *
FROM social_events WHERE event_type = 'message' AND message_to <> user_id
