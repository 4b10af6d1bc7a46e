-- uses: contacts
SELECT user_left AS user_id, user_right AS friend_id FROM contacts WHERE mutual
UNION ALL
SELECT user_right, user_left FROM contacts WHERE mutual
