-- uses: all_time_zone_mart
SELECT DISTINCT month, zone_id, zone_name, month_message, month_reaction, month_subscription, month_user
FROM all_time_zone_mart
