-- uses: zoned_events
WITH active AS (SELECT DISTINCT zone_id, user_id, date_trunc('week', event_ts)::DATE AS week FROM zoned_events),
audiences AS (
    SELECT w.zone_id, w.week, coalesce(list(user_id) FILTER (a.week = w.week), []) AS present,
           coalesce(list(user_id) FILTER (a.week = w.week - 7), []) AS recent,
           coalesce(list(user_id) FILTER (a.week < w.week), []) AS known
    FROM (SELECT DISTINCT zone_id, unnest([week, week + 7]) AS week FROM active) w JOIN active a USING (zone_id)
    WHERE w.week <= (SELECT max(week) FROM active) GROUP BY 1, 2
)
SELECT zone_id, week, len(present) AS active_users, len(present) - len(list_intersect(present, known)) AS new_users,
       len(list_intersect(present, recent)) AS retained_users,
       active_users - new_users - retained_users AS returning_users, len(recent) - retained_users AS lost_users
FROM audiences
