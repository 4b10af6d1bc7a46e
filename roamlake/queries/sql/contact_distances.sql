-- uses: contacts, last_location
WITH measured AS (
    SELECT c.*, max(from_km) AS from_km
    FROM contacts c JOIN last_location a ON a.user_id = user_left JOIN last_location b ON b.user_id = user_right
    JOIN unnest([0, 1, 3, 10, 30, 100, 300, 1000, 3000]) bands(from_km)
      ON great_circle_km(a.lat, a.lon, b.lat, b.lon) >= from_km
    GROUP BY ALL
)
SELECT from_km, count(*) AS pairs, count(*) FILTER (mutual) AS mutual_pairs,
       sum(left_sent + right_sent)::BIGINT AS messages
FROM measured GROUP BY from_km
