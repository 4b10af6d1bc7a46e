-- uses: scoped_visits
SELECT scope, user_id, last(zone_name ORDER BY visit_no) AS act_city,
       last(zone_name ORDER BY visit_no) FILTER (stay_days > 27) AS home_city,
       last(start_ts::DATE ORDER BY visit_no) FILTER (stay_days > 27) AS home_since,
       count(*) AS travel_count, list(zone_name ORDER BY visit_no) AS travel_array,
       last(end_ts AT TIME ZONE 'UTC' AT TIME ZONE timezone ORDER BY visit_no) AS local_time
FROM scoped_visits GROUP BY scope, user_id
