-- uses: all_time_zone_mart
SELECT DISTINCT week, zone_id, zone_name, week_message, week_reaction, week_subscription, week_user
FROM all_time_zone_mart
