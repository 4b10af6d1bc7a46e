-- uses: zoned_events
WITH periods AS (
    SELECT grain, date_trunc(grain, event_ts)::DATE AS period_start, zone_id,
           count(*) FILTER (event_type = 'message') AS messages,
           count(*) FILTER (event_type = 'reaction') AS reactions,
           count(*) FILTER (event_type = 'subscription') AS subscriptions,
           count(DISTINCT user_id) AS users
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM zoned_events) GROUP BY ALL
)
SELECT p.*, p.users - coalesce(b.users, 0) AS user_change
FROM periods p LEFT JOIN periods b
  ON b.grain = p.grain AND b.zone_id = p.zone_id AND b.period_start = date_trunc(p.grain, p.period_start - 1)
