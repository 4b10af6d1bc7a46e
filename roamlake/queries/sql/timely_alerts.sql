-- uses: letters, zoned_events
-- The alerts that are raised if events arrive in the order in which they happened.
WITH firsts AS (SELECT user_id, message_to, min(event_ts) AS first_ts FROM letters GROUP BY ALL),
friends AS (
    SELECT a.user_id, a.message_to AS friend_id, greatest(a.first_ts, b.first_ts) AS since
    FROM firsts a JOIN firsts b ON a.user_id = b.message_to AND a.message_to = b.user_id
), arrivals AS (
    SELECT * FROM zoned_events
    WINDOW in_hour AS (PARTITION BY user_id, date_trunc('hour', event_ts) ORDER BY event_ts, event_id)
    QUALIFY lag([lat, lon]) OVER in_hour IS DISTINCT FROM [lat, lon]
), measured AS (
    SELECT least(a.user_id, friend_id) AS one, greatest(a.user_id, friend_id) AS other, a.event_day, a.event_ts,
           a.zone_id, great_circle_km(a.lat, a.lon, s.lat, s.lon) AS km
    FROM arrivals a JOIN friends f ON f.user_id = a.user_id AND since <= a.event_ts
    JOIN zoned_events s ON s.user_id = friend_id AND s.event_ts BETWEEN a.event_ts - INTERVAL 1 HOUR AND a.event_ts
    QUALIFY row_number() OVER (PARTITION BY a.event_id, friend_id ORDER BY s.event_ts DESC, s.event_id DESC) = 1
), meetings AS (
    SELECT * FROM measured WHERE km <= 1
    QUALIFY row_number() OVER (PARTITION BY one, other, event_day ORDER BY event_ts, zone_id, km) = 1
), alerts AS (
    SELECT * FROM meetings
    QUALIFY coalesce(event_day - lag(event_day) OVER (PARTITION BY one, other ORDER BY event_day) > 7, true)
)
SELECT unnest([one, other]) AS user_id, unnest([other, one]) AS contact_id, event_ts AS alert_ts, zone_id,
       km AS distance_km
FROM alerts
