-- uses: scoped_visits
SELECT user_id, visit_no, zone_id, start_ts, end_ts, stay_days, messages FROM scoped_visits WHERE scope = 'all'
