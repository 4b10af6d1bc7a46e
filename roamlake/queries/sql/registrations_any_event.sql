-- uses: all_time_zone_mart, registrations
SELECT m.month, m.week, m.zone_id, zone_name, count(*) FILTER (r.week = m.week) AS week_user,
       count(*) FILTER (r.month = m.month) AS month_user
FROM all_time_zone_mart m LEFT JOIN registrations r ON r.zone_id = m.zone_id AND basis = 'any' GROUP BY ALL
