-- uses: local_events
SELECT zone_id, isodow(local_ts)::INTEGER AS local_weekday, hour(local_ts)::INTEGER AS local_hour, count(*) AS events,
       count(DISTINCT user_id) AS users, count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM local_events GROUP BY 1, 2, 3
