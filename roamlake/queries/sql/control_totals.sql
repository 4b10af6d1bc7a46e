-- uses: run_dates, scoped_user_marts, scoped_zone_marts, run_suggestions
WITH stored AS (
    SELECT scope, 'user_mart' AS name, travel_count AS amount FROM scoped_user_marts
    UNION ALL SELECT scope, 'zone_mart', week_message FROM scoped_zone_marts
    UNION ALL SELECT run_date::VARCHAR, 'friend_mart', (zone_id IS NOT NULL)::BIGINT FROM run_suggestions
)
SELECT run_date, mart, count(amount) AS row_count, coalesce(sum(amount), 0)::BIGINT AS control_total
FROM (SELECT run_date, unnest(['user_mart', 'zone_mart', 'friend_mart']) AS mart FROM run_dates)
LEFT JOIN stored ON scope = run_date::VARCHAR AND name = mart GROUP BY ALL
