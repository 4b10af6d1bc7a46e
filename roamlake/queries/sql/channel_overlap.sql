-- uses: subscribers
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM subscribers)
SELECT a.channel_id AS channel_left, b.channel_id AS channel_right,
       count(*) / (a.size + b.size - count(*)) AS similarity_estimate,
       a.size AS left_subscribers, b.size AS right_subscribers
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.channel_id < b.channel_id
GROUP BY 1, 2, 4, 5 HAVING similarity_estimate >= 0.5
