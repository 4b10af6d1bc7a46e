-- Every event id of the raw log once, valid or not.
SELECT event_id, event_type,
       CASE WHEN event_type = 'subscription' THEN event.user ELSE event.message_from END AS user_id,
       make_timestamp(epoch_us(coalesce(event.datetime, event.message_ts))) AS event_ts,
       make_timestamp(epoch_us(event.datetime)) AS datetime, make_timestamp(epoch_us(event.message_ts)) AS message_ts,
       event.message_id, event.message_to, event.subscription_channel AS channel_id, lat, lon, date,
       coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS located, count(*) AS copies
FROM geo_events GROUP BY ALL
