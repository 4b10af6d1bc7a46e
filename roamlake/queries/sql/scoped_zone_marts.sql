-- uses: scoped_events, corrected_zoned_events
WITH dated AS (
    SELECT *, date_trunc('month', event_ts)::DATE AS month, date_trunc('week', event_ts)::DATE AS week,
           event_type = 'message'
           AND row_number() OVER (PARTITION BY scope, user_id, event_type ORDER BY event_ts, event_id) = 1 AS registers
    FROM (SELECT * FROM scoped_events UNION ALL BY NAME SELECT 'corrected' AS scope, * FROM corrected_zoned_events)
)
SELECT DISTINCT scope, month, week, zone_id, zone_name,
       count(*) FILTER (event_type = 'message') OVER w AS week_message,
       count(*) FILTER (event_type = 'reaction') OVER w AS week_reaction,
       count(*) FILTER (event_type = 'subscription') OVER w AS week_subscription,
       count(*) FILTER (registers) OVER w AS week_user,
       count(*) FILTER (event_type = 'message') OVER m AS month_message,
       count(*) FILTER (event_type = 'reaction') OVER m AS month_reaction,
       count(*) FILTER (event_type = 'subscription') OVER m AS month_subscription,
       count(*) FILTER (registers) OVER m AS month_user
FROM dated WINDOW w AS (PARTITION BY scope, zone_id, week), m AS (PARTITION BY scope, zone_id, month)
