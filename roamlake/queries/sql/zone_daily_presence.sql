-- uses: visits, home_city
WITH days AS (
    SELECT user_id,
           unnest(generate_series(min(start_ts)::DATE, max(end_ts)::DATE, INTERVAL 1 DAY))::DATE AS presence_day
    FROM visits GROUP BY user_id
), present AS (
    SELECT user_id, presence_day, arg_max(zone_id, visit_no) AS zone_id
    FROM days JOIN visits USING (user_id) WHERE start_ts::DATE <= presence_day GROUP BY ALL
)
SELECT p.zone_id, presence_day, count(*) FILTER (h.zone_id = p.zone_id) AS residents,
       count(*) FILTER (h.zone_id <> p.zone_id) AS visitors, count(*) FILTER (h.zone_id IS NULL) AS no_home
FROM present p LEFT JOIN home_city h USING (user_id) GROUP BY 1, 2
