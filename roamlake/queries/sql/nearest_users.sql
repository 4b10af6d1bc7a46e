-- uses: user_distances
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY distance_km, neighbour_id)::INTEGER AS neighbour_rank,
       neighbour_id, distance_km, same_zone
FROM user_distances QUALIFY neighbour_rank <= 5
