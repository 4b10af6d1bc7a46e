-- uses: visits, home_city, city_dim
WITH at_home AS (
    SELECT user_id, zone_id, visit_no, row_number() OVER w AS trip_no, lead(visit_no) OVER w AS back_no,
           lead(start_ts) OVER w AS back_ts
    FROM visits JOIN home_city USING (user_id, zone_id) WINDOW w AS (PARTITION BY user_id ORDER BY visit_no)
)
SELECT h.user_id, trip_no, min(v.start_ts) AS left_ts, back_ts, list(v.zone_id ORDER BY v.visit_no) AS route,
       max(great_circle_km(a.city_lat, a.city_lon, b.city_lat, b.city_lon)) AS farthest_km
FROM at_home h JOIN visits v ON v.user_id = h.user_id AND v.visit_no > h.visit_no AND v.visit_no < back_no
JOIN city_dim a ON a.city_id = h.zone_id JOIN city_dim b ON b.city_id = v.zone_id
GROUP BY h.user_id, trip_no, back_ts
