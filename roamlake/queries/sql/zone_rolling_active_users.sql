-- uses: zoned_events
SELECT d.zone_id, d.event_day, count(DISTINCT user_id) FILTER (e.event_day = d.event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (e.event_day >= d.event_day - 6) AS users_7d,
       count(DISTINCT user_id) AS users_30d, users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT zone_id, event_day FROM zoned_events) d
JOIN zoned_events e ON e.zone_id = d.zone_id AND e.event_day BETWEEN d.event_day - 29 AND d.event_day
GROUP BY d.zone_id, d.event_day
