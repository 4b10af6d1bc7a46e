-- uses: visits, city_dim
SELECT user_id, zone_id, city_name AS home_city, start_ts::DATE AS home_since, stay_days,
       zone_id <> (SELECT arg_max(zone_id, visit_no) FROM visits WHERE user_id = v.user_id) AS away
FROM visits v JOIN city_dim ON city_id = zone_id WHERE stay_days > 27
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visit_no DESC) = 1
