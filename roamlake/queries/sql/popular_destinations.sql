-- uses: visits, city_dim
SELECT zone_id, city_name AS zone_name, count(*) AS arrivals, count(DISTINCT user_id) AS travellers,
       median(stay_days)::DOUBLE AS median_stay_days, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS destination_rank
FROM visits JOIN city_dim ON city_id = zone_id WHERE visit_no > 1 GROUP BY zone_id, city_name
