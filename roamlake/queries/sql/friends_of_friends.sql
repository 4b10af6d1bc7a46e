-- uses: friend_links, last_location, contacts
WITH links AS (SELECT *, count(*) OVER (PARTITION BY friend_id) AS degree FROM friend_links),
placed AS (SELECT * FROM links JOIN last_location USING (user_id))
SELECT a.user_id AS user_left, b.user_id AS user_right, zone_id, count(*) AS common_friends,
       sum(1 / ln(a.degree)) AS score
FROM placed a JOIN placed b USING (friend_id, zone_id)
ANTI JOIN contacts c ON c.user_left = a.user_id AND c.user_right = b.user_id
WHERE a.user_id < b.user_id GROUP BY ALL
