-- uses: scoped_user_marts
SELECT user_id, travel_count, travel_array FROM scoped_user_marts WHERE scope = 'all'
