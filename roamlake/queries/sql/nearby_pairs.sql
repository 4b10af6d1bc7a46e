-- uses: subscribers, last_location, contacts
WITH members AS (SELECT * FROM subscribers JOIN last_location USING (user_id))
SELECT a.user_id AS user_left, b.user_id AS user_right, CASE WHEN a.zone_id = b.zone_id THEN a.zone_id END AS zone_id,
       count(*) AS shared_channels, great_circle_km(a.lat, a.lon, b.lat, b.lon) AS distance_km,
       c.mutual IS NOT NULL AS in_contact
FROM members a JOIN members b USING (channel_id)
LEFT JOIN contacts c ON c.user_left = a.user_id AND c.user_right = b.user_id
WHERE a.user_id < b.user_id AND distance_km <= 1 GROUP BY ALL
