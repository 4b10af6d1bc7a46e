-- uses: subscribers, contacts
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM subscribers)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard, count(c.mutual) > 0 AS in_contact
FROM sized a JOIN sized b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
LEFT JOIN contacts c ON c.user_left = a.user_id AND c.user_right = b.user_id
GROUP BY 1, 2 HAVING shared_channels >= 3 AND jaccard >= 0.5
