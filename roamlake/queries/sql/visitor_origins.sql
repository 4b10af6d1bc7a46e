-- uses: visits, home_city
SELECT v.zone_id, h.zone_id AS home_zone, count(DISTINCT user_id) AS visitors, count(*) AS stays,
       sum(v.stay_days)::BIGINT AS stay_days, visitors / sum(visitors) OVER (PARTITION BY v.zone_id) AS share
FROM visits v JOIN home_city h USING (user_id) WHERE v.zone_id <> h.zone_id GROUP BY 1, 2
