-- uses: corrected_zoned_events
SELECT zone_id, event_ts::DATE AS event_day,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM corrected_zoned_events GROUP BY 1, 2
