WITH versions AS (
    SELECT * FROM (SELECT * FROM event_updates UNION ALL BY NAME SELECT *, false AS deleted FROM geo_events)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT event_id, event_type,
       CASE WHEN event_type = 'subscription' THEN event.user ELSE event.message_from END AS user_id,
       make_timestamp(epoch_us(coalesce(event.datetime, event.message_ts))) AS event_ts,
       event.message_id, event.message_to, event.subscription_channel AS channel_id,
       CASE WHEN abs(v.lat) <= 90 AND abs(v.lon) <= 180 THEN v.lat END AS lat,
       CASE WHEN abs(v.lat) <= 90 AND abs(v.lon) <= 180 THEN v.lon END AS lon, date, update_id
FROM versions v
WHERE NOT deleted AND event_type IN ('message', 'reaction', 'subscription')
  AND user_id IS NOT NULL AND event_ts IS NOT NULL
