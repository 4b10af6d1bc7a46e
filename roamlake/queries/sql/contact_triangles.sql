-- uses: friend_links
SELECT a.user_id, count(DISTINCT a.friend_id) AS degree, count(c.user_id) AS triangles,
       count(c.user_id) / nullif(count(b.user_id), 0) AS clustering
FROM friend_links a LEFT JOIN friend_links b ON a.user_id = b.user_id AND a.friend_id < b.friend_id
LEFT JOIN friend_links c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id
GROUP BY a.user_id
