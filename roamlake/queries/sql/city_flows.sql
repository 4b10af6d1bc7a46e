-- uses: visits, city_dim
WITH flows AS (
    SELECT date_trunc('month', b.start_ts)::DATE AS month, a.zone_id AS from_zone, b.zone_id AS to_zone,
           count(*) AS moves, count(DISTINCT a.user_id) AS travellers
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND b.visit_no = a.visit_no + 1 GROUP BY ALL
)
SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves,
       great_circle_km(a.city_lat, a.city_lon, b.city_lat, b.city_lon) AS distance_km
FROM flows f LEFT JOIN flows back ON back.month = f.month AND back.from_zone = f.to_zone AND back.to_zone = f.from_zone
JOIN city_dim a ON a.city_id = f.from_zone JOIN city_dim b ON b.city_id = f.to_zone
