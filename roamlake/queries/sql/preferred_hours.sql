-- uses: local_events
SELECT user_id, hour(local_ts)::INTEGER AS local_hour, count(DISTINCT local_ts::DATE) AS days_active
FROM local_events GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days_active DESC, local_hour) = 1
