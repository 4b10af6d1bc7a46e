-- uses: zoned_events
SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM zoned_events) GROUP BY 1, 2
