-- uses: nearest_city
WITH flagged AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
                                  + INTERVAL 30 MINUTE, true) AS starts
    FROM nearest_city
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)::BIGINT AS session_no
    FROM flagged
)
SELECT user_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
       first(zone_id ORDER BY event_ts, event_id) FILTER (zone_id IS NOT NULL) AS zone_id
FROM numbered GROUP BY user_id, session_no
