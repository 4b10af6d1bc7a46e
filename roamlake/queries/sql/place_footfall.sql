-- uses: social_events, place_dim
WITH visitors AS (
    SELECT place_id, user_id, count(*) AS events, count(DISTINCT event_ts::DATE) AS days
    FROM place_dim JOIN social_events ON lat BETWEEN place_lat - 0.01 AND place_lat + 0.01
    WHERE great_circle_km(lat, lon, place_lat, place_lon) <= 0.5 GROUP BY 1, 2
)
SELECT place_id, coalesce(sum(events), 0)::BIGINT AS events, count(user_id) AS users,
       count(*) FILTER (days > 1) AS returning_users
FROM place_dim LEFT JOIN visitors USING (place_id) GROUP BY place_id
