-- uses: visits
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY visit_no)::INTEGER AS move_no, from_zone,
       zone_id AS to_zone, start_ts::DATE AS moved_on
FROM (
    SELECT *, lag(zone_id) OVER (PARTITION BY user_id ORDER BY visit_no) AS from_zone FROM visits WHERE stay_days > 27
)
WHERE from_zone <> zone_id
