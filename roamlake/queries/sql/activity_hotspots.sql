-- uses: zoned_events
WITH spots AS (
    SELECT zone_id, floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
           count(DISTINCT user_id) AS users, count(*) AS events,
           count(*) FILTER (event_type = 'message') AS messages,
           count(*) FILTER (event_type = 'reaction') AS reactions,
           count(*) FILTER (event_type = 'subscription') AS subscriptions
    FROM zoned_events GROUP BY ALL
)
SELECT zone_id,
       row_number() OVER (PARTITION BY zone_id ORDER BY users DESC, events DESC, cell_y, cell_x)::INTEGER AS spot_rank,
       cell_y, cell_x, users, messages, reactions, subscriptions
FROM spots QUALIFY spot_rank <= 10
