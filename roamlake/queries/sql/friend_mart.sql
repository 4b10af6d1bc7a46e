-- uses: run_suggestions, city_dim
SELECT user_left, user_right, TIMESTAMP '2022-06-01 00:00:00' AS processed_dttm, zone_id,
       processed_dttm AT TIME ZONE 'UTC' AT TIME ZONE coalesce(timezone, 'Australia/Sydney') AS local_time
FROM run_suggestions LEFT JOIN city_dim ON city_id = zone_id WHERE run_date = DATE '2022-05-31'
