-- uses: run_dates, located_acts, social_events, letters
-- The friend suggestions of each daily run.
WITH positions AS (
    SELECT * FROM run_dates JOIN located_acts ON date BETWEEN run_date - 29 AND run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, user_id ORDER BY act_ts DESC, event_id DESC) = 1
), members AS (
    SELECT DISTINCT run_date, user_id, channel_id, p.lat, p.lon, zone_id
    FROM positions p JOIN social_events e USING (user_id)
    WHERE event_type = 'subscription' AND e.date BETWEEN run_date - 29 AND run_date
)
SELECT run_date, a.user_id AS user_left, b.user_id AS user_right,
       CASE WHEN a.zone_id = b.zone_id THEN a.zone_id END AS zone_id,
       great_circle_km(a.lat, a.lon, b.lat, b.lon) AS distance_km, count(*) AS shared_channels
FROM members a JOIN members b USING (run_date, channel_id)
WHERE a.user_id < b.user_id AND distance_km <= 1 AND NOT EXISTS (
    SELECT 1 FROM letters l
    WHERE l.user_left = a.user_id AND l.user_right = b.user_id AND l.date BETWEEN run_date - 29 AND run_date
)
GROUP BY ALL
