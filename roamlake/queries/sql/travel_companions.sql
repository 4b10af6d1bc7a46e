-- uses: visits, home_city, contacts
WITH away AS (SELECT v.* FROM visits v JOIN home_city h USING (user_id) WHERE v.zone_id <> h.zone_id),
together AS (
    SELECT user_left, user_right, a.zone_id,
           greatest(a.start_ts, b.start_ts) AS from_ts, least(a.end_ts, b.end_ts) AS to_ts
    FROM contacts JOIN away a ON a.user_id = user_left JOIN away b ON b.user_id = user_right AND a.zone_id = b.zone_id
    WHERE mutual
)
SELECT user_left, user_right, zone_id, count(*) AS shared_stays,
       sum(epoch_us(to_ts) - epoch_us(from_ts)) / 3600000000 AS hours_together, min(from_ts) AS first_together_ts
FROM together WHERE from_ts < to_ts GROUP BY ALL
