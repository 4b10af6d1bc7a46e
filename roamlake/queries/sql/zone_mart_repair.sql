-- uses: scoped_zone_marts
WITH stored AS (SELECT * EXCLUDE (scope, zone_name) FROM scoped_zone_marts WHERE scope = 'all'),
rebuilt AS (SELECT * EXCLUDE (scope, zone_name) FROM scoped_zone_marts WHERE scope = 'corrected')
SELECT month, week, zone_id, CASE WHEN s.week_user IS NULL THEN 'insert' ELSE 'update' END AS change,
       r.* EXCLUDE (month, week, zone_id)
FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM stored) r LEFT JOIN stored s USING (month, week, zone_id)
UNION ALL BY NAME
SELECT month, week, zone_id, 'delete' AS change FROM stored ANTI JOIN rebuilt USING (month, week, zone_id)
