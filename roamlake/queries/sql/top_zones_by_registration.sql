-- uses: registrations, city_dim
SELECT month, zone_id, city_name AS zone_name, count(*) AS new_users,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       rank() OVER (PARTITION BY month ORDER BY count(*) DESC)::INTEGER AS month_rank
FROM registrations JOIN city_dim ON city_id = zone_id WHERE basis = 'message' GROUP BY month, zone_id, city_name
