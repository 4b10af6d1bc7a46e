-- uses: last_location, subscribers
WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id) AS zone_users, count(*) OVER () AS all_users FROM last_location
)
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, channel_id)::INTEGER AS channel_rank,
       channel_id, count(*) AS subscribers, count(*) / zone_users AS reach,
       reach / (sum(count(*)) OVER (PARTITION BY channel_id) / all_users) AS lift
FROM audience JOIN subscribers USING (user_id) WHERE zone_id IS NOT NULL
GROUP BY zone_id, channel_id, zone_users, all_users QUALIFY channel_rank <= 10
