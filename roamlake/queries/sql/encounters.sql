-- uses: social_events, contacts
WITH located AS (SELECT * FROM social_events WHERE lat IS NOT NULL),
met AS (
    SELECT least(a.user_id, b.user_id) AS user_left, greatest(a.user_id, b.user_id) AS user_right, a.event_ts
    FROM located a JOIN located b ON b.event_ts BETWEEN a.event_ts AND a.event_ts + INTERVAL 15 MINUTE
    WHERE a.user_id <> b.user_id AND great_circle_km(a.lat, a.lon, b.lat, b.lon) <= 0.1
)
SELECT user_left, user_right, count(DISTINCT event_ts::DATE) AS days_met, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, count(mutual) > 0 AS in_contact
FROM met LEFT JOIN contacts USING (user_left, user_right) GROUP BY 1, 2
