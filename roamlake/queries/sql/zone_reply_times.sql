-- uses: letters, nearest_city
WITH flagged AS (
    SELECT l.*, zone_id, l.user_id <> lag(l.user_id) OVER thread AS answers
    FROM letters l JOIN nearest_city USING (event_id)
    WINDOW thread AS (PARTITION BY user_left, user_right ORDER BY l.event_ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (answers) OVER (PARTITION BY user_left, user_right ORDER BY event_ts, event_id) AS turn
    FROM flagged
), turns AS (
    SELECT first(zone_id ORDER BY event_ts, event_id) FILTER (zone_id IS NOT NULL) AS zone_id,
           epoch_us(min(event_ts)) AS began,
           (lead(began) OVER (PARTITION BY user_left, user_right ORDER BY turn) - began) // 60000000 AS wait
    FROM numbered GROUP BY user_left, user_right, turn
)
SELECT zone_id, count(*) AS turns, count(wait) AS answered, count(*) FILTER (wait < 1440) AS answered_in_a_day,
       median(wait) AS median_wait_minutes
FROM turns GROUP BY zone_id
