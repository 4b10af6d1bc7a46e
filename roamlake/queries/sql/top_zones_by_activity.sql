-- uses: city_dim, zoned_events
SELECT city_id AS zone_id, city_name AS zone_name,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions,
       count(DISTINCT user_id) AS users,
       rank() OVER (ORDER BY count(DISTINCT user_id) DESC)::INTEGER AS user_rank,
       rank() OVER (ORDER BY count(event_id) DESC)::INTEGER AS event_rank
FROM city_dim LEFT JOIN zoned_events e ON city_id = e.zone_id GROUP BY city_id, city_name
