-- uses: flat_log
WITH checked AS (
    SELECT event_id, copies, date, unnest([
        CASE WHEN coalesce(event_type, '') NOT IN ('message', 'reaction', 'subscription') THEN 'bad_type' END,
        CASE WHEN user_id IS NULL THEN 'no_user' END,
        CASE WHEN event_ts IS NULL THEN 'no_time' END,
        CASE WHEN coalesce(lat, lon) IS NOT NULL AND NOT located THEN 'bad_position' END,
        CASE WHEN event_type IN ('message', 'reaction') AND message_id IS NULL THEN 'no_message_id' END,
        CASE WHEN event_type = 'subscription' AND channel_id IS NULL THEN 'no_channel' END
    ]) AS reason
    FROM flat_log
)
SELECT event_id, reason, reason IN ('bad_type', 'no_user', 'no_time') AS dropped, copies, date
FROM checked WHERE reason IS NOT NULL
