-- uses: social_events
SELECT event_ts::DATE AS event_day,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions,
       count(DISTINCT user_id) AS users, count(*) FILTER (date <> event_ts::DATE) AS refiled
FROM social_events GROUP BY 1
