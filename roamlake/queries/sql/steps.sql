-- uses: social_events
WITH paired AS (
    SELECT *, lag(event_id) OVER w AS previous_event_id, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
           first(lat) OVER w AS first_lat, first(lon) OVER w AS first_lon,
           (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) / 1000000 AS gap_seconds
    FROM social_events WHERE lat IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
)
SELECT event_id, user_id, previous_event_id, great_circle_km(lat0, lon0, lat, lon) AS distance_km, gap_seconds,
       great_circle_km(first_lat, first_lon, lat, lon) AS from_first_km
FROM paired
