-- uses: zoned_events
SELECT floor(lat * 2) / 2 AS south, floor(lon * 2) / 2 AS west, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, event_day)) AS user_days, min(distance_km) AS nearest_km
FROM zoned_events WHERE distance_km > 25 AND (lat <> 0 OR lon <> 0) GROUP BY 1, 2 HAVING users >= 2
