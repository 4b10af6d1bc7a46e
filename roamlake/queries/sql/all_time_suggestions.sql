-- uses: nearby_pairs
SELECT user_left, user_right, zone_id FROM nearby_pairs WHERE NOT in_contact
