-- uses: subscribers, contacts
SELECT a.channel_id, count(DISTINCT a.user_id) AS subscribers, count(b.user_id) AS pairs,
       count(c.mutual) AS contact_pairs, pairs - contact_pairs AS non_contact_pairs
FROM subscribers a LEFT JOIN subscribers b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
LEFT JOIN contacts c ON c.user_left = a.user_id AND c.user_right = b.user_id
GROUP BY a.channel_id
