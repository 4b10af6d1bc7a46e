-- uses: last_location, user_distances, contacts
SELECT l.user_id, zone_id, count(neighbour_id) AS neighbours, count(neighbour_id) - count(mutual) AS strangers
FROM last_location l LEFT JOIN user_distances d ON d.user_id = l.user_id AND distance_km <= 1
LEFT JOIN contacts ON user_left = least(d.user_id, neighbour_id) AND user_right = greatest(d.user_id, neighbour_id)
GROUP BY 1, 2
