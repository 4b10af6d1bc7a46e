-- uses: letters
SELECT user_left, user_right, count(*) FILTER (user_id = user_left) AS left_sent,
       count(*) FILTER (user_id = user_right) AS right_sent, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       left_sent > 0 AND right_sent > 0 AS mutual
FROM letters GROUP BY user_left, user_right
