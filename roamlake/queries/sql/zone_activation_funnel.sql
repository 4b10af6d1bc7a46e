-- uses: registrations, social_events, letters
WITH newcomers AS (
    SELECT user_id, zone_id, date_trunc('month', min(event_ts))::DATE AS month,
           min(event_ts) + INTERVAL 14 DAY AS deadline,
           min(event_ts)::DATE + 14 > (SELECT max(date) FROM social_events) AS pending
    FROM registrations JOIN social_events USING (user_id) WHERE basis = 'any' GROUP BY user_id, zone_id
)
SELECT zone_id, month, count(DISTINCT n.user_id) AS new_users,
       count(DISTINCT n.user_id) FILTER (pending) AS pending_users,
       count(DISTINCT e.user_id) FILTER (e.event_type = 'reaction') AS reacted,
       count(DISTINCT e.user_id) FILTER (e.event_type = 'subscription') AS subscribed,
       count(DISTINCT e.user_id) FILTER (e.event_type = 'message' AND e.message_to IS NOT NULL) AS wrote,
       count(DISTINCT answer.message_to) AS made_friends
FROM newcomers n LEFT JOIN social_events e ON e.user_id = n.user_id AND e.event_ts <= deadline AND NOT pending
LEFT JOIN letters answer ON e.event_type = 'message' AND answer.user_id = e.message_to
                        AND answer.message_to = e.user_id AND answer.event_ts <= deadline
GROUP BY zone_id, month
